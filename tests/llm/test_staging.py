from collections import Counter

from haulbook.llm.staging import draw_stratified_sample, prefilter_by_keys
from tests.compare import collect_sorted_rows


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    filtered_rows = set(
        collect_sorted_rows(
            prefilter_by_keys(df, df.filter("key IS NULL OR key % 100 = 0"), "key")
        )
    )
    assert {
        (None,),
        *((key,) for key in range(100, 50_000, 100)),
    } <= filtered_rows and len(filtered_rows) < 520


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    kind_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id < 2000 THEN 'some' ELSE 'most' END AS kind"
    df = spark.range(20_000).selectExpr("id AS doc_id", kind_expr)
    sample = collect_sorted_rows(draw_stratified_sample(df, 405, "kind"))
    stratum_sizes = Counter(kind for _, kind, _ in sample)
    assert (
        len(sample) == 405
        and stratum_sizes["rare"] == 5
        and 160 < stratum_sizes["some"] < 240
    )
    assert (
        collect_sorted_rows(draw_stratified_sample(df.repartition(3), 405, "kind"))
        == sample
    )
