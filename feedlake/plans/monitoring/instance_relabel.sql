-- Each target address with the instance label that it gets.
SELECT job, address,
       CASE WHEN job = 'kafka' AND regexp_full_match(address, '[^:]+(:\d+)?')
            THEN split_part(address, ':', 1) ELSE address END AS instance,
       count(*) AS n_samples
FROM (SELECT labels['job'] AS job, labels['instance'] AS address FROM metric_samples)
GROUP BY ALL
