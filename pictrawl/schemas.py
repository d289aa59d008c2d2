"""Input table schemas, with their key and ordering columns.

Captures, downloads, manifest files, log updates and run attempts are feeds that may contain late or duplicate rows.
Rows with the same ID are duplicates. "First" and "latest" are defined by the feed's timestamp, with ties broken by ID.
"""

LOG_ENTRY = (
    "keyword string, row_number bigint, status string, folder_path string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, duration_minutes double, image_count bigint, total_size_mb double, "
    "error_message string"
)

TABLES = {
    "keywords": "row_number bigint, keyword string",
    "keyword_files": "file_path string, body binary",
    "request_templates": (
        "template_id bigint, engine string, facet string, first_page int, last_page int, "
        "offset_base int, offset_step int, url_template string"
    ),
    "captures": (
        "capture_id bigint, crawl_id bigint, engine string, keyword string, facet string, page int, "
        "url string, final_url string, status int, body string, fetched_at timestamp_ntz"
    ),
    "downloads": (
        "download_id bigint, engine string, keyword string, url string, status int, body binary, "
        "error_message string, fetched_at timestamp_ntz"
    ),
    "manifest_files": (
        "manifest_id bigint, keyword string, file_name string, written_at timestamp_ntz, body string"
    ),
    "image_files": "file_path string, keyword string, modified_at timestamp_ntz, body binary",
    "run_log": f"engine string, {LOG_ENTRY}",
    "log_updates": f"update_id bigint, engine string, {LOG_ENTRY}",
    "log_files": "file_path string, body binary",
    "run_attempts": (
        "attempt_id bigint, batch_id bigint, engine string, end_row bigint, row_number bigint, "
        "keyword string, start_time timestamp_ntz, end_time timestamp_ntz, image_count bigint, "
        "total_bytes bigint, error_message string"
    ),
    "pages": "page_id bigint, url string, html string",
}

CAPTURE_ORDER = ("fetched_at", "capture_id")
DOWNLOAD_ORDER = ("fetched_at", "download_id")
MANIFEST_ORDER = ("written_at", "manifest_id")
UPDATE_ORDER = ("end_time", "update_id")
ATTEMPT_ORDER = ("start_time", "attempt_id")

CRAWL_KEY = ("crawl_id", "engine", "keyword")
MANIFEST_KEY = ("engine", "keyword")
URL_KEY = ("keyword", "url")
LOG_KEY = ("engine", "keyword", "row_number")

# Image colour signature: per-channel mean and population standard deviation, on a 0-255 scale.
SIGNATURE = ("mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b")

LOG_ENTRY_TYPES = dict(field.split() for field in LOG_ENTRY.split(","))
LOG_COLUMNS = ("engine", *LOG_ENTRY_TYPES)
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Manifest JSON keys: keyword, image count and image URL list.
MANIFEST_KEYWORD = "关键词"
MANIFEST_COUNT = "图片数量"
MANIFEST_URLS = "图片链接列表"
