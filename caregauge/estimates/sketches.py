"""Distinct counts, percentiles and term frequencies computed with map-side partial aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import ENTRY_TABLES, get_item_entries
from caregauge.audit.cohort import ELIGIBILITY_TABLES
from caregauge.functions.dates import minutes_between, month_start
from caregauge.functions.text import fold
from caregauge.functions.words import extract_ascii_words
from caregauge.operators.joins import distinct_keys
from caregauge.questionnaire import COMMENT
from caregauge.sources.tables import Site

# 2^14 registers give a standard error of 0.8% in 8 to 16 kB.
SKETCH_PRECISION = 14
# The rank error of a percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)
MIN_TERM_LENGTH = 4


def reach_sketches(summary: DataFrame) -> DataFrame:
    """Aggregate ``visit_summary`` into visit counts and HyperLogLog patient sketches per clinic and month."""
    return summary.groupBy(
        "location_id", month_start("admit_ts").alias("admit_month")
    ).agg(
        F.expr("count(*) AS visit_count"),
        F.expr(f"hll_sketch_agg(patient_id, {SKETCH_PRECISION}) AS seen"),
        F.expr(
            f"hll_sketch_agg(if(score IS NULL, NULL, patient_id), {SKETCH_PRECISION}) AS scored"
        ),
    )


def estimate_patient_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients seen and scored over a cube of clinic and month.

    For any other slice, filter the sketches first.
    """
    return sketches.cube("location_id", "admit_month").agg(
        F.expr("sum(visit_count) AS visit_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(seen)) AS patients_seen"),
        F.expr("hll_sketch_estimate(hll_union_agg(scored)) AS patients_scored"),
    )


def compute_charting_lags(site: Site) -> DataFrame:
    """Compute the ``minutes`` from admission to creation for each visit document at an audited clinic."""
    site.open(*ELIGIBILITY_TABLES, "clinical_documents")
    visits = site["visits"].join(
        site.lookup("audited_clinics"), "location_id", "left_semi"
    )
    visits = (
        visits.filter("admit_ts IS NOT NULL")
        .select("visit_id", "location_id", "admit_ts")
        .distinct()
    )
    documents = site["clinical_documents"].filter("created_ts IS NOT NULL")
    documents = documents.select(
        "document_id", "visit_id", "document_name", "created_ts"
    ).distinct()
    return documents.join(visits, "visit_id").select(
        "location_id",
        fold("document_name").alias("document_name"),
        minutes_between("admit_ts", "created_ts").alias("minutes"),
    )


def compute_lag_percentiles(lags: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of ``compute_charting_lags`` output per clinic and document name."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    lag_stats = lags.groupBy("location_id", "document_name").agg(
        F.expr("count(*) AS document_count"),
        F.percentile_approx("minutes", quantiles, PERCENTILE_ACCURACY).alias("found"),
    )
    percentile_exprs = (
        f"found[{index}] AS p{percent}_minutes"
        for index, percent in enumerate(PERCENTILES)
    )
    return lag_stats.selectExpr("* EXCEPT (found)", *percentile_exprs)


def frequent_comment_terms(site: Site, min_share: float) -> DataFrame:
    """Return the terms in the screening comments with a relative frequency of at least ``min_share``.

    Counts are partially aggregated map-side and the vocabulary is far smaller than the corpus, so
    exact counting costs no more than a sketch would.
    """
    site.open("text_observations", *ENTRY_TABLES)
    comment_ids = distinct_keys(get_item_entries(site, [COMMENT]), "observation_id")
    comments = (
        site["text_observations"]
        .join(comment_ids, "observation_id", "left_semi")
        .distinct()
    )
    terms = comments.select(
        F.explode(extract_ascii_words("value_text", MIN_TERM_LENGTH)).alias("word")
    )
    counts = terms.groupBy(F.expr("lower(word) AS term")).agg(
        F.expr("count(*) AS occurrences")
    )
    with_total = counts.withColumn(
        "total_terms", counts.selectExpr("sum(occurrences)").scalar()
    )
    return with_total.filter(f"occurrences >= {min_share} * total_terms")
