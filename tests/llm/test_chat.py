"""Chat template tests. All conversations are synthetic, including the turn injection and sandbox escape attempts."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caregauge.llm.chat import (
    CHATML_TEMPLATE,
    format_conversations,
    compute_conversation_digests,
    parse_turns,
)
from caregauge.llm.template_syntax import (
    Constant,
    For,
    Output,
    TemplateError,
    unescape_control,
)
from caregauge.llm.templates import ChatTemplate
from tests.llm.corpora import (
    by_id,
    generate_text,
    records,
    table,
    with_clashing_columns,
)

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Hello"},
    {"role": "user", "content": "Bye"},
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "%0A", "assistant", "😀"]
    )
).map("".join)
# Moves the system prompt to the last turn, so that the last part of a conversation depends on the first.
LATE_SYSTEM_PROMPT_TEMPLATE = """
{%- if messages[0]['role'] == 'system' -%}
    {%- set system = messages[0]['content'] %}{% set messages = messages[1:] -%}
{%- endif -%}
{%- for m in messages -%}
    {{ loop.index }}/{{ loop.length }}{{ '(' ~ system | default('usual') ~ ')' if loop.last }}{{ m.content }};
{%- endfor -%}
"""


def each(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def conversations(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    ).repartition(3)


@pytest.mark.parametrize(
    "source, expected",
    [
        (each("{{ '[' + m['content'] | trim | upper + ']' }}"), "[HI][HELLO][BYE]"),
        (
            each("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}"),
            "1/3,2/3,3/3",
        ),
        (
            each(
                "{% if loop.first %}a{% elif loop.index0 % 2 == 1 and m.content %}b{% else %}c{% endif %}"
            ),
            "abc",
        ),
        (each("{{ m.role not in ['user', 'tool'] }} "), "False True False "),
        (
            each(
                " {#- note -#} {{ m.missing.deeper | default(m.content[-1]) ~ '}}' }}"
            ),
            " }}o}}e}}",
        ),
        (
            "{% set x = 'a' %}"
            + each("{% if loop.last %}{% set x = 'b' %}{% endif %}{{ x }}")
            + "{{ x }}",
            "aaba",
        ),
        (
            "{% set m = 1 %}"
            + each("{% for n in [1, 2] %}{{ m.role[n - 1] }}{% endfor %}")
            + "{{ none or m }}",
            "usasus1",
        ),
        (
            each("{{ tools is defined }}{{ m.role is not none }}{{ not m is string }}"),
            "FalseTrueTrue" * 3,
        ),
        (
            each("{{ m.role[:2] }}{{ m.role[-1:] }}{{ [1, 2, 3][1:2][0] }}"),
            "usr2ast2usr2",
        ),
        (
            "{{ messages | length }}" + each("{{ messages[0].content }}"),
            "3 Hi  Hi  Hi ",
        ),
        (
            "{% for m in messages[2:] %}{{ m.content }} {{ loop.index }}/{{ loop.length }}{% endfor %}",
            "Bye 1/1",
        ),
        (each("{{ m.content.upper }}{{ m['__class__'] }}"), ""),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert ChatTemplate(source).render(MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        each("{{ m.__class__ }}"),
        each("{{ open('x') }}"),
        each("{{ m | eval }}"),
        each("{{ 'a' * 999999999 }}"),
        each("{{ '%999999999s' % 1 }}"),
        each("{% include 'x' %}"),
        each("{{ m.role "),
        each("{{ }}"),
        each("{% if m %}"),
        each("{{ messages[1] }}"),
        each("{{ messages[loop.index0] }}"),
        each("{{ messages }}"),
        each("{{ [messages] }}"),
        each("{{ messages if m }}"),
        each("{% if messages %}{% endif %}"),
        each(each("")),
        each("") * 2,
        "{% for m in messages[-2:] %}{% endfor %}",
        "{% for m in messages[1:2] %}{% endfor %}",
        "no loop",
        each("{{ m is callable }}"),
        each("{{ 'a'" + " | replace('a', 'aaaaaaaaaa')" * 12 + " }}"),
        each("{% set x = 'a' %}" + "{% set x = x ~ x %}" * 60),
        each("{% set x = 1 %}" + "{% set x = [x, x] %}" * 60 + "{{ x }}"),
        each("{{ " + "(" * 40 + "m" + " or m)" * 40 + " }}"),
        each("{{ " + "(" * 2000 + "m" + ")" * 2000 + " }}"),
    ],
)
def test_rejects_unsupported_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.content + 1 }}",
        "{% for digit in loop.index %}{% endfor %}",
        "{{ m.content" + " | replace('', m.content)" * 20 + " }}",
        "{% for letter in m.content %}" * 20 + "{% endfor %}" * 20,
    ],
)
def test_render_raises_template_error_on_failure_or_resource_limit(body):
    template = ChatTemplate(each(body))
    with pytest.raises(TemplateError):
        template.render(MESSAGES)


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ bos ~ 1 }}{% if 1 + 1 > 2 or prompt %}{{ dead }}{% else %}{{ 'B' | lower }}{% endif %}"
    text, loop = ChatTemplate(source + each("{{ m }}"), bos="<s>", prompt=False).tree
    assert text == Output(Constant("a<s>1b")) and isinstance(loop, For)


def test_concatenated_parts_match_full_render_with_prefix_and_generation_prompt():
    template = ChatTemplate("<s>" + CHATML_TEMPLATE, add_generation_prompt=True)
    full_render = template.render(MESSAGES)
    assert full_render.text.startswith(
        "<s><|im_start|>user\n Hi <|im_end|>\n"
    ) and full_render.text.endswith("<|im_start|>assistant\n")
    assert (
        "".join(
            template.render([message], n, 3).text for n, message in enumerate(MESSAGES)
        )
        == full_render.text
    )


@settings(deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.one_of(st.just("assistant"), ADVERSARIAL_TEXTS), ADVERSARIAL_TEXTS)
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    rendering = ChatTemplate(CHATML_TEMPLATE).render(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert parse_turns(rendering.text) == turns and rendering.text.count(
        "<|"
    ) == 2 * len(turns)
    loss_texts = [
        unescape_control(rendering.text[start:end])
        for start, end in rendering.generated
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (1, None, "user", "no turn"),
        (1, -1, None, None),
        (1, 0, "assistant", ""),
        (1, 9000, "assistant", "<|im_end|>é"),
    ]
    rows += [(2, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(50)]
    rows += [(3, 1, "assistant", "a")] * 6 + [(3, 1, "assistant", "b")] * 5
    rows += [
        (4, 0, "assistant", generate_text(4, 200_000)),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", "none"),
    ]
    formatted = format_conversations(conversations(spark, rows[::-1]), turns_per_part=4)
    parts = records(formatted)
    digests = by_id(compute_conversation_digests(formatted), "conv_id")
    assert (
        max(len(parse_turns(part["text"])) for part in parts) == 4 and len(digests) == 5
    )
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        full_render = ChatTemplate(CHATML_TEMPLATE).render(
            [{"role": role, "content": text} for role, text in turns]
        )
        transcript, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert tuple(digests[conv_id].values()) == (
            conv_id,
            len(turns),
            transcript,
            len(loss_text),
            loss_digest,
            full_render.length,
        )


@pytest.mark.parametrize("turns_per_part", [1, 2])
def test_system_prompt_propagates_to_all_parts_of_its_conversation(
    spark, turns_per_part
):
    rows = [
        (1, 0, "system", "S"),
        (1, 1, "user", "a"),
        (1, 2, "assistant", "b"),
        (1, 900, "user", "c"),
    ]
    rows += [(2, 0, "user", "a"), (2, 1, "system", "b"), (3, 0, "system", "alone")]
    rows += [
        (None, None, "system", "T"),
        (None, 5, "user", None),
        (None, 5, "user", None),
    ]
    formatted = format_conversations(
        conversations(spark, rows),
        ChatTemplate(LATE_SYSTEM_PROMPT_TEMPLATE),
        turns_per_part,
    )
    texts = {}
    for part in sorted(records(formatted), key=lambda part: part["first_turn"]):
        texts[part["conv_id"]] = texts.get(part["conv_id"], "") + part["text"]
    assert texts == {
        1: "1/3a;2/3b;3/3(S)c;",
        2: "1/2a;2/2(usual)b;",
        3: "",
        None: "1/2;2/2(T);",
    }


def test_rendering_later_part_raises_without_required_first_message():
    with pytest.raises(ValueError, match="first message"):
        ChatTemplate(LATE_SYSTEM_PROMPT_TEMPLATE).render(MESSAGES[1:], 1, 3)


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(conversations(spark, []))
        ).collect()
        == []
    )
