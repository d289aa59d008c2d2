"""Small synthetic edge-case datasets for every table. Many rows are intentionally malformed.

Values are sampled from short lists to produce key collisions, timestamp ties and skew (one keyword has a third of the rows).
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from pictrawl.engines import ENGINES
from pictrawl.schemas import TABLES
from tests.brute_force.results import image_urls
from tests.support import pictures, rows
from tests.support.result_pages import NEXT_BUTTON, render_result_page
from tests.support.rows import timestamp_at

KEYWORDS = ["red owl"] * 4 + [
    "red_owl",
    "",
    " Pad\u3000",
    "a/b %2F+&#?*~",
    "{page} {quoted}",
    '猫, "😀"\n',
    "NA",
]
PATHS = [f"/i/{number}.jpg" for number in range(25)] + [
    "/j/1.jpg",
    "/i/1.jpg?size=4/3",
    "/i/UP.PNG",
    "/i/",
    "/i/.jpg",
    "/i/a.",
    "/i/a%20(1)~*.jpeg",
    "/i/50%+5",
    "/i/a b",
    "/i/\uffee.jpg",
    "/i/😀.jpg",
    "/i/x?a=1&exph=2",
    "/thumb/7/w/300",
    "/thumb/7/w/640",
    "/thumb/thumb/8.Jpg/w/3000",
    "/photo/owl-450w-450w-7",
    "/photo/owl--7",
]
ALT_TEXTS = [
    "Owl",
    "Owl.",
    "Œuvre: Straße’s  café_ n°1. Extra",
    "a   b__c/d",
    "猫",
    "",
    "ﬁ½ x" * 80,
    "A & <B>",
]
ERRORS = [
    None,
    "timed out。again。",
    "。only a tail",
    "",
    "reset",
    "Reset",
    'two\nlines, "quoted" \\',
]
DECOY_HTML = (
    '<!-- <a class="iusc" href="?mediaurl=hidden&exph"> --><script>"<img src=cdn.thumb.example/s.jpg>"</script>'
    '<a class="iusc x" href="?mediaurl=near&exph"></a><a class="iusc"></a><a class="iusc" href="?mediaurl=a b&exph">'
    '</a><a class="iusc" href="?mediaurl=%zz%ff+%2520&exph"></a><ol><li><img src="/ol.jpg"></ol>'
)
LEGACY_GALLERY_HTML = '<div class="gallery-mosaic-asset"><img src="//old.example/1.jpg"><img src="//old.example/2.jpg"></div>'
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "{}",
    '{"items": [{"picUrl": "http://cut.example/1"}',
    '{"items": {}, "list": 3, "photos": []}',
    '{"items": [], "list": [], "photos": {"photo": []}} trailing',
    '[{"items": [{"picUrl": "http://deep.example"}]}]',
    '{"items": [7, null, "x", {"picUrl": 7}, {"picUrl": null}, {"picUrl": "ok"}], "list": [[], {"img": "ok"}]}',
    '{"photos": {"photo": [{"id": "1", "secret": "s", "server": "7", "farm": 2, "url_o": null}, {"id": "2"}, null]}}',
]


def _shuffle_with_duplicates(random: Random, records: list[dict]) -> list[dict]:
    """Return the records in random order, with every tenth record duplicated."""
    return random.sample(records + records[::10], len(records) + len(records[::10]))


def _make_link(random: Random, engine: str) -> str:
    host = (
        "cdn.thumb.example"
        if engine == "thumb"
        else random.choice(["img.example"] * 4 + ["IMG.example:80"])
    )
    url = random.choice(["https://"] * 8 + ["//", ""]) + host + random.choice(PATHS)
    return random.choice([url] * 12 + ["", "data:cdn.thumb.example.jpg"])


def _make_body(
    random: Random,
    engine: str,
    keyword: str,
    page: int,
    n_links: int,
    error_rate: float,
) -> str:
    links = [_make_link(random, engine) for _ in range(n_links)]
    total = random.choice(
        [
            " 3 ",
            "of 1,0",
            "0",
            "2<b>9</b>",
            "<i></i><b>4</b>",
            "many",
            "1234567890",
            "٣",
        ]
    )
    extra = f'<nav><p><a href="/search?q={keyword}&amp;page={page + 1}"></a><a href="//away"></a><a></a></nav>' f'<div class="b_aE_c6506">{total}</div><span class="padding-mini horizontal-right">{total}</span>' + random.choice(
        ["", DECOY_HTML, LEGACY_GALLERY_HTML if page % 2 else ""]
    ) + (
        NEXT_BUTTON if random.random() >= error_rate else ""
    )
    title = (
        "Page Not Found"
        if random.random() < error_rate
        else " page not found &amp; more "
    )
    heading = "<i>Oo</i>ps" if random.random() < error_rate else "oops</h1><h1>Oops"
    body = render_result_page(
        engine, links, title, heading, extra, random.sample(ALT_TEXTS, 5)
    )
    if engine.endswith("api") and random.random() < 3 * error_rate:
        body = random.choice(MALFORMED_JSON)
    return (
        f'<script>{{}}</script><script id="initData">{body}</script>'
        if (engine, page) == ("listapi", 0)
        else body
    )


def _make_captures(random: Random) -> list[dict]:
    captures = []
    for engine in ENGINES:
        for crawl in range(12):
            keyword = random.choice([*KEYWORDS, "unlisted"])
            is_long_crawl = crawl == 0
            error_rate = 0 if is_long_crawl else random.choice([0, 0.05, 0.2])
            page_sizes = [1] if is_long_crawl else random.choice([[0, 0, 0, 3], [2, 7]])
            for page in range(random.choice([-1, 0, 1]), 103 if is_long_crawl else 8):
                n_blocked = (
                    random.choice([1, 4, 5, 7]) if random.random() < error_rate else 0
                )
                for attempt in range(
                    n_blocked
                    + (
                        random.choice([0, 2, 3])
                        if random.random() < 2 * error_rate
                        else 1
                    )
                ):
                    body = _make_body(
                        random,
                        engine,
                        keyword,
                        page,
                        random.choice(page_sizes),
                        error_rate,
                    )
                    row = rows.make_capture(
                        len(captures) * 7919 % 100_003, engine, body, keyword, page
                    )
                    row |= {
                        "crawl_id": crawl % 8 + 1 - is_long_crawl,
                        "facet": random.choice(["all", "all", "large"]),
                    }
                    row["fetched_at"] = timestamp_at(
                        60 * crawl + 10 * page + attempt // 2
                    )
                    if attempt < n_blocked:
                        row |= random.choice(
                            [{"final_url": "/bot-wall"}, {"body": body + "异常访问"}]
                        )
                    elif random.random() < error_rate:
                        row |= random.choice(
                            [
                                {"status": 403},
                                {"status": 503},
                                {"status": 404},
                                {"body": None},
                            ]
                        )
                    elif random.random() < error_rate / 4:
                        row |= {"status": None, "final_url": None}
                    captures.append(row)
    return captures + [
        rows.make_capture(-1, "unknown", "<nav><a href='/x'>", url="no slashes")
    ]


def _make_downloads(random: Random, captures: list[dict]) -> list[dict]:
    source_captures = {
        (row["keyword"], url): row
        for row in captures
        if row["body"]
        for url in image_urls(row)
    }
    bodies = [
        b"\xff\xd8\xff",
        b"\x89PNG\r\n\x1a\n",
        b"GIF8",
        b"BM",
        b"II*\0",
        b"RIFF....WEBP",
        b"<html>",
        b"",
        b"x",
    ]
    downloads = []
    for (keyword, url), capture in source_captures.items():
        for _ in range(random.choice([0, 1, 1, 1, 2, 2, 6])):
            body = random.choice(bodies) + bytes(
                random.choice([0, random.randrange(200)])
            )
            row = rows.download(len(downloads) * 7919 % 100_003, url, body, keyword)
            row["engine"] = random.choice([None, capture["engine"]])
            row["fetched_at"] = capture["fetched_at"] + (
                timestamp_at(random.choice([-1, 0, 0, 0.01, 60, 60.01, 12_000]))
                - timestamp_at(0)
            )
            if random.random() < (0.7 if "IMG" in url else 0.2):
                row["status"] = random.choice([None, 200, 403, 404, 429, 500])
                row |= {
                    "body": random.choice([None, None, body]),
                    "error_message": random.choice(ERRORS),
                }
            downloads.append(row)
    return downloads


def _make_manifest_files(random: Random, downloads: list[dict]) -> list[dict]:
    files = []
    for manifest_id in range(150):
        keyword = random.choice(KEYWORDS)
        attempted_urls = [row["url"] for row in downloads if row["keyword"] == keyword]
        urls = random.choices(
            attempted_urls, k=random.choice([0, 2, 30])
        ) + random.sample([None, "", 7, ["x"], "untried"], 2)
        row = rows.make_manifest(
            manifest_id,
            random.choice(["anchor", "grid", "scroll", "Other", "猫", ""]),
            urls,
            keyword,
        )
        body = row["body"]
        edge_case_bodies = [
            "",
            "[]",
            "{}",
            body[:-2],
            f"\n{body}",
            f"{body}\r\n{{",
            f"{body} x",
            json.dumps(json.loads(body)),
            '{"图片数量": 1, "图片链接列表": "x"}',
            '{"图片数量": "1", "图片链接列表": ["x"]}',
            '{"图片数量": 1.0, "图片链接列表": ["data:x"]}',
            '{"图片数量": -1, "图片链接列表": []}',
        ]
        files.append(
            row
            | {
                "body": random.choice([body] * 14 + edge_case_bodies),
                "written_at": timestamp_at(manifest_id % 3),
            }
        )
    return files + [rows.make_manifest(150, "grid", ["a", "b", "c"], "three")]


def _make_image_files(random: Random) -> list[dict]:
    near_duplicates = [
        pictures.encode_png(
            pictures.shift_red_mean(pictures.make_noise_image(1, 20, 20), step * 0.3)
        )
        for step in range(12)
    ]
    grey = pictures.make_noise_image(2, channels=1)
    large = pictures.make_noise_image(3, 3840, 11)
    other_bodies = [
        pictures.encode_png(grey),
        pictures.encode_bmp(grey.repeat(3, axis=2)),
        pictures.encode_png(pictures.make_noise_image(4, channels=4)),
        pictures.encode_png(large),
        pictures.encode_bmp(large),
        pictures.encode_png(pictures.make_noise_image(5, 13, 3840)),
        pictures.encode_png(pictures.make_noise_image(6, 9, 40)),
        pictures.encode_png(pictures.make_noise_image(7, 10, 10)),
        near_duplicates[0][:-13],
        near_duplicates[0][:-1],
        pictures.encode_bmp(large)[:-40],
        b"\xff\xd8\xff\xe0",
        b"GIF89a",
        b"<html>",
        b"",
    ]
    names = [
        "a.png",
        "a.JPG",
        "a%20(1).png",
        "a__1_.png",
        "a.png?x=1",
        "?x.png",
        "a",
        "a.",
        ".png",
        "a.txt",
        "😀.bmp",
    ]
    files = {}
    for index in range(260):
        name = random.choice(["", "", "sub.dir/", "?(x)/", f"{index}"]) + random.choice(
            names + ["\uffee.png.png"]
        )
        row = rows.make_image_file(
            name,
            random.choice(near_duplicates + other_bodies),
            random.choice(KEYWORDS),
            index % 7,
        )
        files[row["file_path"]] = row
    return list(files.values())


def _make_log_row(random: Random, keywords: list[dict]) -> dict:
    keyword_row = random.choice(keywords)
    return rows.make_log_row(
        keyword_row["row_number"],
        random.choice([keyword_row["keyword"] or ""] * 5 + ["changed"]),
        random.choice(["figure", "photoapi", "other site"]),
        status=random.choice(["success", "success", "failed", "Failed"]),
        end_time=timestamp_at(random.choice([1, 2, 300])),
        image_count=random.choice([None, 0, 1499, 1500, 5000, -1]),
        total_size_mb=random.choice([None, 0.25]),
        error_message=random.choice(ERRORS),
    )


def _make_run_attempts(random: Random, keywords: list[dict]) -> list[dict]:
    attempts = []
    for batch in range(24):
        engine = random.choice(["photoapi", "photoapi", "figure", "thumb"])
        crash_rate = random.choice([0.2, 0.9])
        start_index = random.randrange(len(keywords))
        minute = 40 * batch
        end_row = random.choice([0, 9, 4000, 10**15])
        for keyword_row in keywords[start_index : start_index + 8]:
            for _ in range(random.choice([1, 1, 2, 3, 4])):
                minute += random.choice([0, 1, 1.25, 3])
                keyword = random.choice(
                    [keyword_row["keyword"] or ""] * 15 + ["changed"]
                )
                row = rows.make_attempt(
                    len(attempts) * 7919 % 100_003,
                    keyword_row["row_number"],
                    keyword,
                    engine,
                )
                row |= {
                    "batch_id": batch % 20,
                    "end_row": end_row,
                    "start_time": timestamp_at(minute),
                }
                row["end_time"] = random.choice(
                    [
                        timestamp_at(minute + 0.125),
                        timestamp_at(minute + 0.375),
                        timestamp_at(minute + 1),
                    ]
                    * 3
                    + [None]
                )
                row["image_count"] = random.choice([None, 0, 1499, 1500, 4999, 5000])
                row["total_bytes"] = random.choice(
                    [None, 2**17, 3 * 2**17, 12_345_678_901]
                )
                row["error_message"] = (
                    random.choice(ERRORS[1:]) if random.random() < crash_rate else None
                )
                attempts.append(row)
    return attempts


def _make_keyword_files() -> list[dict]:
    texts = [
        "",
        "\n",
        "keyword",
        "keyword\n",
        '\ufeffkeyword\r\nowl\r\n\r\n""\r\n"a,""b""\nc"\r\nNA\r\n null ',
        "id,keyword\n1,owl\n2\n3,\n,猫,extra\n \n",
        "Keyword\nowl\n",
        '\n\n"keyword"\nowl\n\n',
        "keyword\na\u2028b\\\n",
    ]
    bodies = [text.encode() for text in texts] + [
        "keyword\nowl".encode("utf-16"),
        b"keyword\ncaf\xe9\n",
    ]
    files = [
        (f"lists/{index}/{name}", body)
        for index, body in enumerate(bodies)
        for name in ("a.csv", "a.txt")
    ]
    files += [
        ("lists/old.txt", b"a\rb\r\r\nc\r"),
        ("lists/notes.md", b"keyword\nowl\n"),
    ]
    return [{"file_path": path, "body": body} for path, body in files]


def _make_log_files() -> list[dict]:
    header = "keyword,row_number,status,folder_path,start_time,end_time,duration_minutes,image_count,size,error"
    valid_record = "owl,2,success,downloads/owl,2025-03-09 02:30:00,2025-03-09 02:31:00,1.0,1500,2.5,"
    replacements = [
        ("owl,2", "NA,1"),
        ("owl,2", ",2"),
        ("owl,2", "owl,"),
        (",1500", ",1500.0"),
        (",1500", ",1500.5"),
        (",1500", ","),
        (",1500", ", 1500"),
        (",1500", ",-1"),
        ("02:30:00", "2:30"),
        ("03-09 02:31", "02-30 02:31"),
        ("2.5,", "2.5"),
        ("2.5,", "2.5,,"),
        ("2.5,", "big,"),
        ("2.5,", '-2,"a, ""b""\r\nc\\"'),
        ("2.5,", "2.5, x "),
    ]
    records = [
        header,
        valid_record,
        valid_record,
        *(valid_record.replace(old, new) for old, new in replacements),
    ]
    bodies = ["\n".join(records) + "\n", "\r\n".join(records)[:-9], header, ""]
    return [
        {"file_path": f"logs/thumb/a b/{n}.csv", "body": body.encode()}
        for n, body in enumerate(bodies)
    ]


def _make_request_templates() -> list[dict]:
    all_placeholders = (
        "/{slug}/{plus}?q={quoted}&k={keyword}&o={offset}&p={page}{page}&{unknown}{"
    )
    basic_templates = [
        rows.make_template(
            template_id,
            engine,
            f"https://www.{engine}.example/search?q={{keyword}}&page={{page}}",
            0,
            12,
        )
        for template_id, engine in enumerate(ENGINES)
    ]
    return basic_templates + [
        rows.make_template(
            20,
            "anchor",
            all_placeholders,
            2,
            3,
            offset_base=-5,
            offset_step=2_000_000_000,
        ),
        rows.make_template(21, "thumb", all_placeholders, facet="large"),
        rows.make_template(22, "grid", "no placeholder", 1, 2),
        rows.make_template(23, "grid", "{keyword}", 5, 4),
        rows.make_template(24, "preview", all_placeholders, 2, None),
        rows.make_template(25, "mosaic", all_placeholders, 1, None, offset_step=110),
        rows.make_template(26, "anchor", "{keyword}", 1, None),
    ]


def _make_pages() -> list[dict]:
    html_samples = [
        None,
        "",
        "plain text",
        "<TITLE> A &amp; B </TITLE><title></title><script> if (a < b) x('&amp;<h1>') </script>",
        "<nav><ul><li><a HREF=/a>1</a><li><b><a href=' /b '></a></b><ul><li><a href=/a></a><a href=''></a><a></a>",
        "<article><h1>Top <b>line</b></h1><div><h1>deep</h1></div><p>open<h1>after</h1></article><h1>out</h1>",
        "<div class='ad big'>a<!-- b --><div class=ad>c&#233;</div></div><div class='Ad bad'>no</div><div class=ad>cut",
    ]
    return [
        {"page_id": page_id, "url": None, "html": html}
        for page_id, html in enumerate(html_samples)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    keywords = rows.make_keyword_rows(*KEYWORDS, None, "never crawled") + [
        {"row_number": 5000, "keyword": "far"}
    ]
    captures = _make_captures(random)
    downloads = _make_downloads(random, captures)
    log_rows = (_make_log_row(random, keywords) for _ in range(60))
    return {
        "keywords": keywords,
        "keyword_files": _make_keyword_files(),
        "request_templates": _make_request_templates(),
        "captures": _shuffle_with_duplicates(random, captures),
        "downloads": _shuffle_with_duplicates(random, downloads),
        "manifest_files": _shuffle_with_duplicates(
            random, _make_manifest_files(random, downloads)
        ),
        "image_files": _make_image_files(random),
        "run_log": list(
            {
                (row["engine"], row["keyword"], row["row_number"]): row
                for row in log_rows
            }.values()
        ),
        "log_updates": _shuffle_with_duplicates(
            random,
            [_make_log_row(random, keywords) | {"update_id": n} for n in range(80)],
        ),
        "log_files": _make_log_files(),
        "run_attempts": _shuffle_with_duplicates(
            random, _make_run_attempts(random, keywords)
        ),
        "pages": _make_pages(),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every standard table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        pq.write_table(
            rows.make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder
