-- The first aged hot copy of each event that the cold tier lacks.
SELECT event_id, seq, event_type, repository, login, payload, ts
FROM github_events
WHERE tier IN ('hot', 'both') AND ts < TIMESTAMPTZ '2024-01-21 00:00:00+00'
  AND event_id NOT IN (SELECT event_id FROM github_events WHERE tier IN ('cold', 'both'))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
