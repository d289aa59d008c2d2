from pyspark.sql import functions as F

from pictrawl.llm.corpus import bounded_sample
from pictrawl.llm.spans import SpanFinder, redact_spans
from tests.support.compare import values


def test_redaction_replaces_full_spans_and_preserves_other_text(spark):
    cases = {
        "🙂 12 and ab34cd,\ufeff 5": "🙂 [number] and [word],\ufeff [number]",
        "7\ufeffx": "[number]\ufeffx",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    text = F.col("text")
    spans = F.concat(
        SpanFinder("number", "[0-9]+").spans(text),
        SpanFinder("word", "ab[0-9]+cd").spans(text),
    )
    df = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
    assert [
        redacted for _, redacted in values(df.select("id", redact_spans(text, spans)))
    ] == list(cases.values())


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        values(bounded_sample(spark.range(9000, numPartitions=n), ["id"], 50))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
    assert values(bounded_sample(spark.range(3), ["id"], 50)) == [0, 1, 2]
