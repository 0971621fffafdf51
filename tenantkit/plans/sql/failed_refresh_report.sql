SELECT m.id AS model_id, m.displayName, m.workspaceId, w.displayName AS workspace_name, r.id AS refresh_id,
       r.startTime, r.endTime, r.status, coalesce(r.status = 'Failed', false) AS failed,
       CASE WHEN r.status = 'Failed' THEN r.serviceExceptionJson END AS exception
FROM (SELECT DISTINCT id, displayName, workspaceId FROM artifacts WHERE type = 'SemanticModel') m
LEFT JOIN workspaces w ON w.id = m.workspaceId
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM run_history WHERE kind = 'SemanticModelRefresh')
    QUALIFY row_number() OVER (PARTITION BY itemId ORDER BY startTime DESC NULLS LAST, id) = 1
) r ON r.itemId = m.id
