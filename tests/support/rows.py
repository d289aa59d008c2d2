"""Row factories for the standard tables, with defaults for fields a test does not specify."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pictrawl import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(minute: float) -> datetime:
    return datetime(2025, 3, 9) + timedelta(minutes=minute)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in schemas.TABLES[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def make_keyword_rows(*keywords: str | None) -> list[dict]:
    return [
        {"row_number": row_number, "keyword": keyword}
        for row_number, keyword in enumerate(keywords, 1)
    ]


def make_template(
    template_id: int,
    engine: str,
    url_template: str,
    first_page=1,
    last_page=1,
    **fields,
) -> dict:
    pagination = dict(
        first_page=first_page, last_page=last_page, offset_base=0, offset_step=0
    )
    return (
        dict(
            template_id=template_id,
            engine=engine,
            facet="all",
            url_template=url_template,
            **pagination,
        )
        | fields
    )


def make_capture(
    capture_id: int, engine: str, body: str | None, keyword="owl", page=1, **fields
) -> dict:
    url = f"https://www.{engine}.example/search?q={keyword}&page={page}"
    request = dict(
        capture_id=capture_id,
        crawl_id=1,
        engine=engine,
        keyword=keyword,
        facet="all",
        page=page,
    )
    return (
        request
        | dict(
            url=url,
            final_url=url,
            status=200,
            body=body,
            fetched_at=timestamp_at(capture_id),
        )
        | fields
    )


def download(
    download_id: int, url: str, body: bytes | None = b"image", keyword="owl", **fields
) -> dict:
    response = dict(
        status=None if body is None else 200,
        body=body,
        fetched_at=timestamp_at(download_id),
    )
    return (
        dict(download_id=download_id, engine=None, keyword=keyword, url=url, **response)
        | fields
    )


def make_manifest_body(keyword: str, urls: list) -> str:
    return json.dumps(
        {"关键词": keyword, "图片数量": len(urls), "图片链接列表": urls},
        ensure_ascii=False,
    )


def make_manifest(
    manifest_id: int, engine: str, urls: list, keyword="owl", **fields
) -> dict:
    file_fields = dict(
        keyword=keyword,
        file_name=f"pic_{engine}_{keyword}.txt",
        body=make_manifest_body(keyword, urls),
    )
    return (
        dict(
            manifest_id=manifest_id, written_at=timestamp_at(manifest_id), **file_fields
        )
        | fields
    )


def make_image_file(
    file_name: str, body: bytes, keyword="owl", minute: float = 0
) -> dict:
    return dict(
        file_path=f"downloads/{keyword}/{file_name}",
        keyword=keyword,
        modified_at=timestamp_at(minute),
        body=body,
    )


def make_log_row(row_number: int, keyword="owl", engine="figure", **fields) -> dict:
    key = dict(engine=engine, keyword=keyword, row_number=row_number)
    timing = dict(
        start_time=timestamp_at(0), end_time=timestamp_at(1), duration_minutes=1.0
    )
    result = dict(
        status="success", image_count=2000, total_size_mb=1.5, error_message=None
    )
    return key | timing | result | {"folder_path": f"downloads/{keyword}"} | fields


def make_attempt(
    attempt_id: int, row_number=1, keyword="owl", engine="figure", **fields
) -> dict:
    row = dict(
        attempt_id=attempt_id,
        batch_id=1,
        engine=engine,
        end_row=9,
        row_number=row_number,
        keyword=keyword,
    )
    result = dict(image_count=9000, total_bytes=3 * 2**19, error_message=None)
    return (
        row
        | dict(
            start_time=timestamp_at(10 * attempt_id),
            end_time=timestamp_at(10 * attempt_id + 2),
        )
        | result
        | fields
    )
