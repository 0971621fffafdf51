-- Reasons each role assignment is not allowed for its scope.
WITH r AS (
  SELECT ord, scope, scopeId, principal.id AS principal_id,
         coalesce(principal.type IN ('User', 'Group', 'ServicePrincipal', 'ServicePrincipalProfile'), false) AS type_ok,
         coalesce(CASE scope
           WHEN 'Workspace' THEN role IN ('Admin', 'Contributor', 'Member', 'Viewer')
           WHEN 'DeploymentPipeline' THEN role IN ('Admin', 'Contributor', 'Member', 'Viewer')
           WHEN 'Connection' THEN role IN ('Owner', 'User', 'UserWithReshare')
           WHEN 'Domain' THEN role IN ('Admin', 'Contributor')
           ELSE false END, false) AS role_ok
  FROM (SELECT * FROM role_assignments QUALIFY row_number() OVER (PARTITION BY ord) = 1))
SELECT ord, scope, scopeId, principal_id, type_ok AND role_ok AS valid,
       list_filter([CASE WHEN NOT type_ok THEN 'bad_type' END, CASE WHEN NOT role_ok THEN 'bad_role' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM r
