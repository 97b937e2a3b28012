WITH contents AS (
    SELECT source_key, landed_at, list(line_text ORDER BY line_no) AS content
    FROM facility_lines JOIN landed_files USING (source_key)
    WHERE line_text <> ''
    GROUP BY ALL
)
SELECT source_key, first(source_key) OVER copies AS original_key, len(content) AS line_count,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) // 1000000 AS delay_seconds
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, source_key)
QUALIFY source_key <> original_key
