-- The current manifest row per file with its delivery count and lateness.
SELECT path, arg_max(read_group, delivered_at) AS read_group, arg_max(sample, delivered_at) AS sample,
       upper(trim(arg_max(platform, delivered_at))) AS platform, arg_max(run_date, delivered_at) AS run_date,
       max(delivered_at) AS delivered_at, count(*) AS deliveries,
       max(delivered_at) > arg_max(run_date, delivered_at) + INTERVAL 7 DAY AS late
FROM read_files GROUP BY path
