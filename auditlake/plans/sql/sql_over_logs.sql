-- Events, distinct users and MFA-backed events per action.
-- DuckDB SQL, used to test the query.
SELECT event_name,
       count(*) AS n_events,
       count(DISTINCT principal) AS n_users,
       count(*) FILTER (mfa) AS n_mfa
FROM audit_events
GROUP BY event_name
