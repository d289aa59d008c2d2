"""Tests that column functions match their Python equivalents."""

import csv
import io
import json
from random import Random
from urllib.parse import quote, unquote

import pytest
from pyspark.sql import functions as F

from pictrawl.functions import content, documents, measures, names, text, urls
from pictrawl.sources.delimited import csv_fields, csv_records
from tests.brute_force.collect import caption_name
from tests.brute_force.images import get_extension
from tests.support.rows import timestamp_at


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def make_random_texts(tokens, count=1500) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


@pytest.mark.parametrize(
    ("function", "in_python", "pieces"),
    [
        (urls.quote, quote, "aZ0 +*~/%2F&_.-é猫😀\n"),
        (
            urls.unquote,
            unquote,
            [
                "%",
                "+",
                "%2",
                "%20",
                "%25",
                "%zz",
                "%C3",
                "%a9",
                "%ED",
                "%A0",
                "%F0",
                "%9F",
                "é",
            ],
        ),
        (text.strip, str.strip, " \t\n\x1f\x85\xa0\u200b\u2028\u3000a😀"),
        (names.name_from_caption, caption_name, "aB1 _.,/-ßÆœ’éﬁ½猫\n"),
        (names.suffix, lambda name: get_extension(name) or None, ".a😀\n"),
    ],
    ids=["quote", "unquote", "strip", "caption", "suffix"],
)
def test_matches_python_on_random_text(spark, function, in_python, pieces):
    inputs = make_random_texts(pieces)
    assert apply_column_function(spark, function, [*inputs, None]) == [
        *map(in_python, inputs),
        None,
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            urls.host,
            {
                "HTTP://A.example:80/x": "a.example:80",
                "//a/b": "",
                "a://b?c://d": "b",
                "x://#": "",
            },
        ),
        (urls.with_scheme, {"//a//b": "https://a//b", "/a": "/a", "a\n//b": "a\n//b"}),
        (
            urls.with_scheme_unless_http,
            {"/a": "https:/a", "httpx": "httpx", "HTTP://a": "https:HTTP://a"},
        ),
        (urls.encode_spaces, {" a  b&\t": "a%20%20b&"}),
        (
            lambda href: urls.extract_wrapped_url(href, "u", "n"),
            {
                "?u=a%2Fb&n=1&n=2": "a/b&n=1",
                "?u=a b&n": None,
                "?u=&n": None,
                "?u=a b&u=c&n": "c",
            },
        ),
        (
            lambda href: urls.preview_url(href, "//host"),
            {
                "/4-owl-4-14": "//host/260nw-owl-260nw-1260nw.jpg",
                "/owl": None,
                "/owl--1": None,
            },
        ),
        (
            names.name_from_url,
            {
                "//a/b.PNG?x": "b.PNG",
                "//a/b.gif": "b.gif.jpg",
                "//a/b?c=4/3": "3.jpg",
                "a/": ".jpg",
            },
        ),
        (
            names.name_from_photo_id,
            {"/thumb/1/thumb/2/w/3/w/4": "2.jpg", "plain.jpeg": "plain.jpeg"},
        ),
        (
            lambda name: names.repair_file_name(name, F.lit("png")),
            {
                "a%20%(1)*~.jpg?b.c": "a___1___.jpg",
                "?a.b?": "?a.b?",
                ".hidden": ".hidden.png",
                "a.?b": "a..png",
            },
        ),
        (names.as_jpg_name, {"a.PNG.png.PNG": "a.jpg.png.jpg"}),
        (names.name_from_caption, {"x" * 300: "x" * 250 + ".jpg"}),
    ],
)
def test_edge_cases(spark, function, cases):
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_marker_windows_overlap_and_count_code_points(spark):
    inputs = make_random_texts(["_b.jpg", "😀", "\n", "ab", "_b.jp"])
    expected = [
        [s[max(0, i - 4) : i + 6] for i in range(len(s)) if s.startswith("_b.jpg", i)]
        for s in inputs
    ]
    assert (
        apply_column_function(
            spark, lambda page: urls.extract_marker_windows(page, "_b.jpg", 4), inputs
        )
        == expected
    )


def test_content_kind_is_detected_from_magic_bytes(spark):
    cases = {
        b"\xff\xd8\xff": "jpeg",
        b"\xff\xd8": "other",
        b"MM\0*": "tiff",
        b"RIFF\n\0\0\0WEBP": "webp",
    }
    cases |= {b"RIFF0000WAVE": "other", b"": "empty", b"<": "html", b" <html>": "other"}
    assert apply_column_function(spark, content.content_kind, cases, "binary") == list(
        cases.values()
    )


def test_sizes_round_half_to_even(spark):
    sizes = [0, 2**17, 3 * 2**17, 5 * 2**17, 12_345_678_901]
    assert apply_column_function(spark, measures.mebibytes, sizes, "bigint") == [
        round(size / 2**20, 2) for size in sizes
    ]


def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    def compute_time_measures(timestamp):
        later = measures.add_seconds(timestamp, 7200)
        return F.struct(
            later,
            measures.truncate_to_hour(later),
            measures.minutes_between(timestamp, later),
        )

    assert tuple(
        *apply_column_function(
            spark, compute_time_measures, [timestamp_at(30.5)], "timestamp_ntz"
        )
    ) == (timestamp_at(150.5), timestamp_at(120), 120.0)


def test_json_parsing_requires_single_valid_object(spark):
    def extract_strings(document):
        return F.transform(
            documents.json_array(document, ["a"]), documents.string_value
        )

    invalid = [
        '{"a": ["x"]',
        '{"a": ["x"]} 1',
        '{"a": ["x"]},{"a": []}',
        "{'a': ['x']}",
        '{"a": ["x",]}',
        "",
    ]
    invalid += [
        '{"a": ["x"], "b": NaN}',
        '{"a": ["x"], "b": "\\q"}',
        '[{"a": ["x"]}]',
        '{"a": "x"}',
        '{"A": []}',
    ]
    invalid += [
        '{"a": ["x"]}],"x":[1',
        '{"a": ["x"]},"x":1',
        '{"a": ["x"]}}',
        "null",
        "7",
    ]
    assert apply_column_function(spark, extract_strings, invalid) == [None] * len(
        invalid
    )
    valid = {
        ' {"\\u0061": ["\\/", 1, null, ["x"], ""]}\n': ["/", None, None, None, ""],
        '{"a": []}': [],
    }
    valid[json.dumps({"a": ["x" * 2_000_000]})] = ["x" * 2_000_000]
    assert apply_column_function(spark, extract_strings, valid) == list(valid.values())


def test_json_records_allow_duplicate_keys_and_non_object_elements(spark):
    def extract_urls(document):
        entries = documents.json_records(document, ["items"], "struct<picUrl: variant>")
        return F.transform(
            entries, lambda entry: documents.string_value(entry["picUrl"])
        )

    body = '{"items":[{"picUrl":"c"},7,{"picUrl":"d","k":1,"k":2},{"picUrl":5}]}'
    assert apply_column_function(spark, extract_urls, [body]) == [
        ["c", None, "d", None]
    ]


def test_csv_round_trips_arbitrary_values(spark):
    cells = make_random_texts('a ,"\n\r\\猫')
    rng = Random(1)
    tables = []
    csv_texts = []
    for line_ending in ["\n", "\r\n"] * 100:
        tables.append([rng.choices(cells, k=rng.randint(1, 3)) for _ in range(4)])
        csv.writer(
            buffer := io.StringIO(), lineterminator=line_ending, quoting=csv.QUOTE_ALL
        ).writerows(tables[-1])
        csv_texts.append(buffer.getvalue())
    tables.append([['"' * 100_000, "x" * 100_000]])
    csv_texts.append('"' * 200_002 + "," + "x" * 100_000)
    parsed = apply_column_function(
        spark,
        lambda csv_text: F.transform(csv_records(csv_text), csv_fields),
        csv_texts,
    )
    assert parsed == [
        [[cell or None for cell in record] for record in table] for table in tables
    ]
