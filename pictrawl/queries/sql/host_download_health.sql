WITH {{judged_downloads}},
daily AS (
    SELECT *, fetched_at::DATE AS fetch_day, string_split(error_message, '。')[1] AS short_error
    FROM judged_downloads
),
top_errors AS (
    SELECT host, fetch_day, short_error AS top_error
    FROM daily
    WHERE short_error <> ''
    GROUP BY host, fetch_day, short_error
    QUALIFY row_number() OVER (PARTITION BY host, fetch_day ORDER BY count(*) DESC, short_error) = 1
)
SELECT host, fetch_day,
    count(*) AS n_requests,
    count(*) FILTER (ok) AS n_ok,
    count(*) FILTER (status IN (429, 500, 502, 503, 504)) AS n_retryable,
    count(*) FILTER (status = 403) AS n_blocked,
    count(*) FILTER (status IS NULL) AS n_no_response,
    n_requests - n_ok - n_retryable - n_blocked - n_no_response AS n_other,
    top_error
FROM daily LEFT JOIN top_errors USING (host, fetch_day)
GROUP BY host, fetch_day, top_error
