-- Each event row with its group, normalized user and repository details.
SELECT seq, event_id, repository,
       CASE WHEN event_type IN ('PushEvent', 'CreateEvent', 'DeleteEvent', 'ReleaseEvent')
                THEN 'code'
            WHEN event_type IN ('PullRequestEvent', 'PullRequestReviewEvent') THEN 'review'
            WHEN event_type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'discussion'
            WHEN event_type IN ('WatchEvent', 'ForkEvent') THEN 'interest'
            ELSE 'other' END AS event_group,
       lower(trim(login, ' ')) AS login,
       coalesce(ends_with(lower(trim(login, ' ')), '[bot]'), false) AS is_bot, lang, stars
FROM github_events
LEFT JOIN repos USING (repository)
