"""Extract questionnaire answers by joining visit -> document -> entry -> value.

All requested items are extracted in one pass over the values. Visits, documents, entries and texts
are deduplicated before they are joined, so that duplicate parent and child rows never cause
join fan-out. Both sides of every join also come directly from a shuffle, which lets adaptive
query execution split skewed partitions. No join is keyed by patient alone. When a site's
tables are bucketed by visit, none of these joins shuffles.

``aggregate_visit_answers`` joins bottom-up instead, from values to visits. It shuffles each table once, combines an
entry's checklist selections into a bitmask before the next join, and handles skewed parent keys explicitly.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.audit.cohort import VISIT_ARCHIVE
from caregauge.functions.problem_sets import answer_bitmask
from caregauge.functions.text import text_equals
from caregauge.operators.bloom import bloom_prefilter
from caregauge.operators.joins import (
    find_skewed_parents,
    join_parents,
    deduplicate_with_counts,
)
from caregauge.questionnaire import CHECKLISTS, COMMENT, ITEMS_BY_CHART, SCORE
from caregauge.sources.schemas import PARENTS
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site
from caregauge.sources.tallies import RowCounter

ENTRY_TABLES = ("observation_entries", "observation_items")
DOCUMENT_DETAILS = ("document_name", "created_ts")
CONDENSED_SCHEMA = (
    "visit_id bigint, patient_id bigint, admit_ts timestamp_ntz, item string, document_name string, "
    "created_ts timestamp_ntz, value string, problems bigint, copies bigint"
)


def get_required_answer_tables(items: Collection[str]) -> list[str]:
    """Return the names of the tables needed to join visits to their answers for ``items``."""
    value_tables = {
        "text_observations" if item == COMMENT else "list_values" for item in items
    }
    return ["clinical_documents", *ENTRY_TABLES, *sorted(value_tables)]


def get_item_entries(site: Site, items: Collection[str]) -> DataFrame:
    """Return the observation_entries rows for ``items``, with the item name as ``item``."""
    item_names = site.lookup("observation_items").selectExpr(
        "item_id", "item_name AS item"
    )
    return site["observation_entries"].join(
        item_names.filter(F.col("item").isin(*items)), "item_id"
    )


def filter_clinic_records(site: Site, documents: DataFrame | None = None) -> DataFrame:
    """Filter ``documents`` (by default the site's table) to clinic records, where the questionnaire is expected."""
    if documents is None:
        return site.matching(
            "clinical_documents", "document_name", site.policy.clinic_record
        )
    return documents.filter(text_equals("document_name", site.policy.clinic_record))


def prefilter_site_by_visits(
    site: Site, visits: DataFrame, items: Collection[str]
) -> Site:
    """Return the site with most documents, entries and values unrelated to ``visits`` filtered out.

    Bloom filters propagate the required ids from parent to child tables, dropping other rows before the shuffle. This
    helps when ``visits`` is a small fraction of all visits, unless the site is bucketed and needs no shuffle anyway.
    """
    if any(part.carried for part in site.parts()):
        return site
    document_counts = RowCounter(documents="true")
    key_counts = RowCounter(
        entry_id="true", observation_id="observation_id IS NOT NULL"
    )
    documents = materialize(
        document_counts.of(
            bloom_prefilter(site["clinical_documents"], visits, "visit_id")
        ),
        "documents",
    )
    entries = bloom_prefilter(
        get_item_entries(site, items).drop("item"),
        documents,
        "document_id",
        count=document_counts["documents"],
    )
    entries = materialize(key_counts.of(entries), "entries")
    value_tables = {
        name: bloom_prefilter(site[name], entries, join_key, count=key_counts[join_key])
        for name, (parent, join_key) in PARENTS.items()
        if parent == "observation_entries" and name in get_required_answer_tables(items)
    }
    return site.with_tables(
        clinical_documents=documents, observation_entries=entries, **value_tables
    )


def get_clinic_record_answers(site: Site, items: Collection[str]) -> DataFrame:
    """Return the list values on clinic records, with each record's visit_id and patient_id.

    Intended for callers that aggregate per visit first, and then join to visits on these two ids.
    """

    def join_values_to_records(part: Site) -> DataFrame:
        entries = (
            get_item_entries(part, items)
            .select("entry_id", "document_id", "item", *part.carried)
            .distinct()
        )
        records = (
            filter_clinic_records(part)
            .select("document_id", "visit_id", "patient_id")
            .distinct()
        )
        values = part.join(part["list_values"], entries, ["entry_id"])
        values = part.join(values, records, ["document_id", "patient_id"])
        return values.select("visit_id", "patient_id", "item", "value")

    return reduce(DataFrame.union, map(join_values_to_records, site.parts()))


def _add_duplicate_count(df: DataFrame, count_col: str, collapse: bool) -> DataFrame:
    """Add ``count_col``. If ``collapse`` is set, deduplicate and count the rows; otherwise each count is 1."""
    if collapse:
        return df.groupBy(*df.columns).agg(F.expr(f"count(*) AS {count_col}"))
    return df.selectExpr("*", f"1L AS {count_col}")


def _get_visit_documents(
    site: Site,
    visits: DataFrame,
    by_chart: bool,
    document_columns: Sequence[str],
    collapse: bool,
) -> DataFrame:
    """Return the visits' clinic records (all documents if ``by_chart``), with ``is_record`` and ``in_chart`` flags."""
    visit_cols = ["visit_id", "patient_id", "admit_ts"]
    selected_document_cols = [
        "document_id",
        "visit_id",
        "patient_id",
        *document_columns,
    ]
    if by_chart:
        is_record = text_equals("document_name", site.policy.clinic_record).alias(
            "is_record"
        )
        documents = site["clinical_documents"].select(
            *selected_document_cols, "chart_id", "arc_type", is_record
        )
        visits = visits.selectExpr(
            *visit_cols, "chart_id AS visit_chart", f"{VISIT_ARCHIVE} AS visit_archive"
        )
        flag_exprs = [
            "is_record",
            "chart_id = visit_chart AND arc_type = visit_archive AS in_chart",
        ]
    else:
        documents = filter_clinic_records(site).select(*selected_document_cols)
        visits = visits.select(*visit_cols)
        flag_exprs = ["true AS is_record", "false AS in_chart"]
    documents = _add_duplicate_count(documents, "documents", collapse)
    visits = _add_duplicate_count(visits, "visits", collapse)
    visit_documents = site.join(documents, visits, ["visit_id", "patient_id"])
    return visit_documents.selectExpr(
        *selected_document_cols,
        "admit_ts",
        *flag_exprs,
        "documents * visits AS document_copies",
    )


def _get_document_values(
    site: Site, items: Collection[str], collapse: bool
) -> list[DataFrame]:
    """Return list values and free-text values by document_id. Only list values have a patient id.

    The two are unioned into one DataFrame, unless the union would discard their bucketing.
    """
    entry_cols = ["entry_id", "document_id", "item", *site.carried]
    value_dfs = []
    if list_items := [item for item in items if item != COMMENT]:
        entries = _add_duplicate_count(
            get_item_entries(site, list_items).select(*entry_cols), "entries", collapse
        )
        list_answers = site.join(site["list_values"], entries, ["entry_id"])
        value_dfs.append(
            list_answers.selectExpr(
                *entry_cols,
                "value",
                "patient_id AS value_patient_id",
                "entries AS value_copies",
            )
        )
    if COMMENT in items:
        entries = _add_duplicate_count(
            get_item_entries(site, [COMMENT]).select(*entry_cols, "observation_id"),
            "entries",
            collapse,
        )
        text_answers = site.join(
            entries,
            _add_duplicate_count(site["text_observations"], "texts", collapse),
            ["observation_id"],
        )
        value_dfs.append(
            text_answers.selectExpr(
                *entry_cols,
                "value_text AS value",
                "bigint(NULL) AS value_patient_id",
                "entries * texts AS value_copies",
            )
        )
    return value_dfs if site.carried else [reduce(DataFrame.unionByName, value_dfs)]


def _iter_visit_answer_parts(
    site: Site,
    visits: DataFrame,
    items: Collection[str],
    document_columns: Sequence[str],
    collapse: bool,
) -> Iterator[DataFrame]:
    """Yield the DataFrames that ``get_visit_answers`` unions. A visit's answers to an item are never split across them."""
    by_chart = any(item in ITEMS_BY_CHART for item in items)
    is_valid_document = F.when(
        F.col("item").isin(*ITEMS_BY_CHART), F.col("in_chart")
    ).otherwise(F.col("is_record"))
    for part in site.parts():
        documents = _get_visit_documents(
            part, visits, by_chart, document_columns, collapse
        )
        for values in _get_document_values(part, items, collapse):
            yield (
                part.join(values, documents, ["document_id"])
                .filter(is_valid_document)
                .filter(f"item = '{COMMENT}' OR value_patient_id = patient_id")
                .selectExpr(
                    *(
                        "visit_id",
                        "patient_id",
                        "admit_ts",
                        "document_id",
                        *document_columns,
                    ),
                    *(
                        "entry_id",
                        "item",
                        "value",
                        "document_copies * value_copies AS copies",
                    ),
                )
            )


def get_visit_answers(
    site: Site,
    visits: DataFrame,
    items: Collection[str],
    *,
    document_columns: Sequence[str] = (),
    collapse: bool = True,
) -> DataFrame:
    """Return the qualifying answers to ``items`` for ``visits``, in long format.

    A document must match both the visit and its patient. Physical problems and comments
    qualify if the document is in the visit's chart and archive; other items qualify if it is a
    clinic record. A list value must also match the patient id.

    ``copies`` is the number of combinations of duplicate source rows that a row represents. If
    ``collapse`` is false, each combination is returned as a separate row.
    """
    return reduce(
        DataFrame.union,
        _iter_visit_answer_parts(site, visits, items, document_columns, collapse),
    )


def get_all_answers(site: Site, items: Collection[str]) -> DataFrame:
    """Return the answers to ``items`` for all visits, with one row per combination of duplicate source rows."""
    site.open("visits", *get_required_answer_tables(items))
    answers = get_visit_answers(
        site, site["visits"], items, document_columns=DOCUMENT_DETAILS, collapse=False
    )
    return answers.drop("admit_ts", "copies")


def _find_skewed_join_keys(site: Site, items: Collection[str]) -> dict[str, DataFrame]:
    """Find the skewed parent ids for each join key in the answer joins. Skipped for tables bucketed by visit."""
    if site.carried:
        return {}
    child_tables = {
        "visit_id": site["clinical_documents"],
        "document_id": site["observation_entries"],
    }
    if "list_values" in get_required_answer_tables(items):
        child_tables["entry_id"] = site["list_values"]
    if COMMENT in items:
        child_tables["observation_id"] = site["observation_entries"]
    return find_skewed_parents(child_tables)


def _join_to_parents(
    site: Site,
    children: DataFrame,
    parents: DataFrame,
    join_key: str,
    skewed_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Join child rows to their parents on ``join_key``, multiplying ``copies`` by the parent's duplicate count."""
    if site.carried:
        joined = site.join(
            children,
            deduplicate_with_counts(parents, *dict.fromkeys([join_key, *site.carried])),
            [join_key],
        )
    else:
        joined = join_parents(children, parents, join_key, skewed_keys.get(join_key))
    return joined.withColumn("copies", F.expr("copies * _copies")).drop("_copies")


def _equals_without_join_key(left_col: str, right_col: str) -> Column:
    """Test integer equality with XOR, so that Spark doesn't treat it as an extra join key and shuffle again."""
    return F.expr(f"({left_col} ^ {right_col}) = 0")


def _aggregate_document_values(
    site: Site, items: Collection[str], skewed_keys: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Like ``_get_document_values``, but aggregate each checklist entry's selections into a ``problems`` bitmask."""
    entry_cols = ["document_id", *site.carried]
    value_dfs = []
    if list_items := [item for item in items if item != COMMENT]:
        # Encode the item name as an integer so that entries can be deduplicated without a sort.
        item_names = F.lit(list_items)
        item_index = (
            F.array_position(item_names, F.col("item")).cast("int").alias("asked")
        )
        entries = get_item_entries(site, list_items).select(
            "entry_id", *entry_cols, item_index
        )
        values = site["list_values"].selectExpr(
            "entry_id",
            *site.carried,
            "patient_id AS value_patient_id",
            "value",
            "1L AS copies",
        )
        list_answers = _join_to_parents(site, values, entries, "entry_id", skewed_keys)
        list_answers = list_answers.withColumn(
            "item", F.element_at(item_names, F.col("asked"))
        )
        group_cols = [
            name
            for name in list_answers.columns
            if name not in ("asked", "value", "copies")
        ]
        non_checklist_value = F.when(
            ~F.col("item").isin(*CHECKLISTS), F.col("value")
        ).alias("text")
        aggregated = list_answers.groupBy(*group_cols, non_checklist_value).agg(
            F.bit_or(answer_bitmask(items=items)).alias("problems"),
            F.expr("sum(copies) AS copies"),
        )
        value_dfs.append(
            aggregated.selectExpr(
                *entry_cols,
                "value_patient_id",
                "item",
                "text AS value",
                "problems",
                "copies",
            )
        )
    if COMMENT in items:
        entries = get_item_entries(site, [COMMENT]).selectExpr(
            *entry_cols, "observation_id", "1L AS copies"
        )
        text_answers = _join_to_parents(
            site, entries, site["text_observations"], "observation_id", skewed_keys
        )
        value_dfs.append(
            text_answers.selectExpr(
                *(
                    *entry_cols,
                    "bigint(NULL) AS value_patient_id",
                    f"'{COMMENT}' AS item",
                ),
                *("value_text AS value", "bigint(NULL) AS problems", "copies"),
            )
        )
    return value_dfs if site.carried else [reduce(DataFrame.unionByName, value_dfs)]


def aggregate_visit_answers(
    site: Site, visits: DataFrame, items: Collection[str], *, dated: bool = True
) -> DataFrame:
    """Return the same answers as ``get_visit_answers``, aggregated to the coarsest grain the audit can use.

    Per visit, a checklist has one row with its ``problems`` bitmask, a yes/no question one row per distinct
    value, and a score or comment one row per distinct value and, if ``dated``, document name and timestamp.
    """
    detail_cols = (
        DOCUMENT_DETAILS if dated and (SCORE in items or COMMENT in items) else ()
    )
    is_chart_item = F.col("item").isin(*ITEMS_BY_CHART)
    is_dated_item = F.col("item").isin(SCORE, COMMENT)
    is_record = text_equals("document_name", site.policy.clinic_record).alias(
        "is_record"
    )
    has_chart_items = any(item in ITEMS_BY_CHART for item in items)
    in_chart = (
        _equals_without_join_key("chart_id", "visit_chart")
        & _equals_without_join_key("arc_type", "visit_archive")
        if has_chart_items
        else F.lit(False)
    )
    visits = visits.filter("patient_id IS NOT NULL").selectExpr(
        *("visit_id", "patient_id AS visit_patient_id", "admit_ts"),
        *("chart_id AS visit_chart", f"{VISIT_ARCHIVE} AS visit_archive"),
    )
    answer_dfs = []
    for part in site.parts():
        skewed_keys = _find_skewed_join_keys(part, items)
        documents = (
            part["clinical_documents"]
            if has_chart_items
            else filter_clinic_records(part)
        ).select(
            "document_id",
            "visit_id",
            "patient_id",
            "chart_id",
            "arc_type",
            is_record,
            *detail_cols,
        )
        for values in _aggregate_document_values(part, items, skewed_keys):
            document_answers = (
                _join_to_parents(part, values, documents, "document_id", skewed_keys)
                .filter(is_chart_item | F.col("is_record"))
                .filter(
                    (F.col("item") == COMMENT)
                    | _equals_without_join_key("patient_id", "value_patient_id")
                )
                .select(
                    *(
                        "visit_id",
                        "patient_id",
                        "chart_id",
                        "arc_type",
                        "copies",
                        "item",
                        "value",
                        "problems",
                    ),
                    *(
                        F.when(is_dated_item, F.col(name)).alias(name)
                        for name in detail_cols
                    ),
                )
            )
            answer_dfs.append(
                _join_to_parents(
                    part, document_answers, visits, "visit_id", skewed_keys
                )
                .filter(~is_chart_item | in_chart)
                .filter(_equals_without_join_key("patient_id", "visit_patient_id"))
                .groupBy(
                    "visit_id", "patient_id", "admit_ts", "item", *detail_cols, "value"
                )
                .agg(
                    F.expr("bit_or(problems) AS problems"),
                    F.expr("sum(copies) AS copies"),
                )
            )
    return reduce(DataFrame.union, answer_dfs)
