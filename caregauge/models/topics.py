"""Topic modelling for screening comments.

Comments are only a sentence or two long, and two on the same topic often share no words. Each word therefore
starts with a random embedding, which is propagated over the word co-occurrence graph for a few steps (Chen
et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). Words from one topic
end up with similar embeddings, while those of generic phrases shrink towards zero. Comments are then clustered
by the sum of their word embeddings. Rare words are kept, and the vocabulary is never collected to the driver.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.words import extract_content_words, extract_unicode_words
from caregauge.operators.joins import distinct_keys, salted_join
from caregauge.sources.storage import materialize

TERMS_PER_TOPIC = 10
UNASSIGNED, PLACEHOLDER = -1, -2
# Filler that staff enter when there is nothing to report. Comments containing only these words get no topic.
PLACEHOLDER_WORDS = "applicable chart comment comments concerns na nil none note notes nothing null see today".split()
# Maximum number of words between two co-occurring words. Keeps the cost linear in text length.
REACH = 12
PROPAGATION_STEPS = 4
# The co-occurrence count at which an edge gets half its full weight, and the weight of each word's self-loop.
HALF_TRUST, OWN_TIE = 3, 0.05
RESTARTS = 3
_AXES = [f"axis_{dim}" for dim in range(32)]


def _find_proper_nouns(comments: DataFrame) -> DataFrame:
    """Return each ``word``, lowercased, that is always capitalized but not always in all caps."""
    spelling = F.col("spelling")
    is_name = F.every(spelling.rlike(r"^\p{Lu}")) & F.some(spelling.rlike(r"\p{Ll}"))
    tokens = comments.select(
        F.explode(extract_unicode_words("comment_text")).alias("spelling")
    )
    return distinct_keys(
        tokens.groupBy(F.lower(spelling).alias("word"))
        .agg(is_name.alias("name"))
        .filter("name"),
        "word",
    )


def _compute_word_affinities(
    texts: DataFrame, tokens: DataFrame, num_comments: int
) -> DataFrame:
    """Compute the normalized edge weight between each ``word`` and co-occurring ``other`` from their correlation."""
    context = f"slice(words, greatest(place - {REACH}, 0) + 1, least(place, {REACH}) + {REACH + 1})"
    pairs = texts.selectExpr(
        "copies",
        f"inline(transform(words, (word, place) -> (word AS word, {context} AS nearby)))",
    )
    pairs = pairs.selectExpr("copies", "word", "explode(nearby) AS other").groupBy(
        "word", "other"
    )
    word_freqs = tokens.groupBy("word").agg(
        F.expr(f"sum(copies) / {num_comments + 1} AS p")
    )
    correlation = (
        f"(together / {num_comments + 1} - p * q) / sqrt(p * (1 - p) * q * (1 - q))"
    )
    # The square root stops edges within a boilerplate phrase from dominating edges between phrases.
    weight = f"if(word = other, {OWN_TIE}, sqrt(greatest({correlation}, 0)) * together / (together + {HALF_TRUST}))"
    edges = (
        pairs.agg(F.expr("sum(copies) AS together"))
        .join(word_freqs, "word")
        .join(word_freqs.toDF("other", "q"), "other")
    )
    edges = materialize(
        edges.selectExpr("word", "other", "p", f"{weight} AS strength").filter(
            "strength > 0"
        ),
        "ties",
    )
    degrees = edges.groupBy("word", "p").agg(F.expr("sum(strength) AS degree"))
    mean_degree = degrees.selectExpr("sum(p * degree) / sum(p)").first()[0]
    return materialize(
        edges.join(degrees, "word").selectExpr(
            "word", "other", f"strength / (degree + {mean_degree}D) AS part"
        ),
        "ties",
    )


def _embed_words(edges: DataFrame) -> DataFrame:
    random_init = (f"xxhash64(word, '{axis}') / pow(2, 63) AS {axis}" for axis in _AXES)
    embeddings = edges.filter("word = other").selectExpr("word", *random_init)
    for _ in range(PROPAGATION_STEPS):
        neighbours = edges.join(
            embeddings.withColumnRenamed("word", "other"), "other"
        ).groupBy("word")
        embeddings = neighbours.agg(
            *(F.expr(f"sum(part * {axis}) AS {axis}") for axis in _AXES)
        )
    return embeddings


def _assign_topics(texts: DataFrame, tokens: DataFrame, topics: int) -> DataFrame:
    """Cluster the text embeddings with k-means and return the ``topic_id`` of each ``text_id``."""
    num_comments = texts.agg(F.sum("copies")).first()[0]
    single_topic = texts.selectExpr("text_id", "0 AS topic_id")
    if topics == 1 or tokens.isEmpty():
        return single_topic
    token_embeddings = salted_join(
        tokens,
        _embed_words(_compute_word_affinities(texts, tokens, num_comments)),
        ["word"],
        "inner",
        spread_by=["text_id"],
    )
    text_embeddings = token_embeddings.groupBy("text_id", "copies").agg(
        *(F.expr(f"sum({axis}) AS {axis}") for axis in _AXES)
    )
    vectors = VectorAssembler(inputCols=_AXES, outputCol="sum").transform(
        materialize(text_embeddings, "comment-directions")
    )
    vectors = Normalizer(inputCol="sum", outputCol="features").transform(vectors)
    if sum(vectors.select(Summarizer.variance(F.col("features"))).first()[0]) < 1e-12:
        return single_topic
    models = (
        KMeans(k=topics, weightCol="copies", predictionCol="topic_id", seed=seed).fit(
            vectors
        )
        for seed in range(RESTARTS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .select("text_id", "topic_id")
    )


def _top_terms(tokens: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each topic's top terms: words that are frequent in the topic and rare outside it."""
    counts = (
        tokens.join(assignments, "text_id")
        .groupBy("topic_id", "word")
        .agg(F.expr("sum(copies) AS uses"))
    )
    scored = counts.selectExpr(
        "topic_id",
        "word",
        "uses * pow(uses / sum(uses) OVER (PARTITION BY word), 3) AS score",
    )
    rank = F.row_number().over(
        Window.partitionBy("topic_id").orderBy(F.desc("score"), "word")
    )
    top_words = (
        scored.withColumn("place", rank)
        .filter(f"place <= {TERMS_PER_TOPIC}")
        .groupBy("topic_id")
    )
    return top_words.agg(
        F.expr(
            "array_join(sort_array(collect_list((place, word))).word, ', ') AS top_terms"
        )
    )


def comment_topics(comments: DataFrame, topics: int) -> DataFrame:
    """Up to ``topics`` themes of ``screening_comments``, with one row per clinic and theme that occurs there.

    Every comment that isn't null counts for one theme, for ``PLACEHOLDER`` if it is one such as "none", or for
    ``UNASSIGNED`` if it has no words. ``topic_share`` is the theme's part of the clinic's ``comments``, and ``lift``
    is that against the ``overall_share``. Names make no theme and are no ``top_terms``, as far as their capital
    shows them. One that is also written small can get through: treat the terms like the comments.
    """
    comments = materialize(
        comments.filter("comment_text IS NOT NULL").select("clinic", "comment_text"),
        "comments",
    )
    tokenized = comments.select(
        "clinic", extract_content_words("comment_text").alias("words")
    )
    tokenized = materialize(
        tokenized.groupBy("clinic", "words")
        .count()
        .withColumn("text_id", F.xxhash64("words")),
        "comments",
    )
    has_content = F.size(F.array_except("words", F.lit(PLACEHOLDER_WORDS))) > 0
    texts = (
        tokenized.filter(has_content)
        .groupBy("text_id", "words")
        .agg(F.expr("sum(count) AS copies"))
    )
    tokens = texts.selectExpr("text_id", "copies", "explode(words) AS word")
    tokens = materialize(
        tokens.join(_find_proper_nouns(comments), "word", "left_anti"), "uses"
    )
    assignments = materialize(_assign_topics(texts, tokens, topics), "topics")
    fallback_id = F.when(has_content | (F.size("words") == 0), UNASSIGNED).otherwise(
        PLACEHOLDER
    )
    counts = tokenized.join(assignments, "text_id", "left").withColumn(
        "topic_id", F.coalesce("topic_id", fallback_id)
    )
    counts = counts.groupBy("clinic", "topic_id").agg(F.expr("sum(count) AS comments"))

    def total_over(*partition_cols: str) -> Column:
        return F.sum("comments").over(Window.partitionBy(*partition_cols))

    return counts.join(_top_terms(tokens, assignments), "topic_id", "left").select(
        "clinic",
        "topic_id",
        F.expr("coalesce(top_terms, '') AS top_terms"),
        "comments",
        (F.col("comments") / total_over("clinic")).alias("topic_share"),
        (total_over("topic_id") / total_over()).alias("overall_share"),
        (
            F.col("comments")
            / total_over("clinic")
            * total_over()
            / total_over("topic_id")
        ).alias("lift"),
    )
