judged_captures AS (
    SELECT DISTINCT *,
        coalesce(contains(final_url, 'bot-wall') OR contains(final_url, 'sign-in')
                 OR contains(body, '异常访问'), false) AS blocked,
        coalesce(status = 200 AND body IS NOT NULL AND NOT blocked, false) AS good
    FROM captures
)
