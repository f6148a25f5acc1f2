-- The events of watched repositories.
SELECT seq, event_id, event_type, repository, login, ts
FROM github_events
WHERE repository IN (SELECT repository FROM repos WHERE watched)
