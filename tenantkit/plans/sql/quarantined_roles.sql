WITH r AS (
  SELECT DISTINCT ord, scope, scopeId, id AS principal_id, principal.type AS principal_type,
         principal.displayName AS display_name, role,
         coalesce(principal.type IN ('User', 'Group', 'ServicePrincipal', 'ServicePrincipalProfile'), false) AS type_ok,
         coalesce(role IN ('Admin', 'Contributor') AND scope IN ('Workspace', 'DeploymentPipeline', 'Domain')
               OR role IN ('Member', 'Viewer') AND scope IN ('Workspace', 'DeploymentPipeline')
               OR role IN ('Owner', 'User', 'UserWithReshare') AND scope = 'Connection', false) AS role_ok
  FROM role_assignments)
SELECT ord, scope, scopeId, principal_id, principal_type, display_name, role,
       list_concat(CASE WHEN type_ok THEN [] ELSE ['bad_type'] END, CASE WHEN role_ok THEN [] ELSE ['bad_role'] END) AS reasons
FROM r WHERE NOT (type_ok AND role_ok)
