-- Workspace and domain assignments plus logged grants minus logged revocations.
WITH cur AS (
  SELECT scope, scopeId, principal.id AS principal_id, role, principal.type AS principal_type, 0 AS src, ord
  FROM role_assignments WHERE scope IN ('Workspace', 'Domain')),
grants AS (
  SELECT scope, scopeId, id AS principal_id, role, type AS principal_type, 1 AS src, ord
  FROM catalog_changes WHERE entity = 'role' AND op = 'grant'),
revokes AS (
  SELECT DISTINCT scope, scopeId, id AS principal_id, role
  FROM catalog_changes WHERE entity = 'role' AND op = 'revoke'),
merged AS (
  SELECT scope, scopeId, principal_id, role, arg_min({'t': principal_type}, (src, ord)).t AS principal_type
  FROM (SELECT * FROM cur UNION ALL SELECT * FROM grants)
  GROUP BY scope, scopeId, principal_id, role)
SELECT m.* FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM revokes r WHERE r.scope IS NOT DISTINCT FROM m.scope
                  AND r.scopeId IS NOT DISTINCT FROM m.scopeId AND r.principal_id IS NOT DISTINCT FROM m.principal_id
                  AND r.role IS NOT DISTINCT FROM m.role)
