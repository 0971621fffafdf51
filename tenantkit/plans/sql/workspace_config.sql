-- Each workspace's details with its workspace-scope roles, normalised, in listing order.
WITH r AS (
  SELECT scopeId, ord,
         {'user_uuid': id, 'user_type': principal.type, 'role': role,
          'display_name': coalesce(principal.displayName, ''),
          'group_type': CASE WHEN principal.type = 'Group' THEN coalesce(principal.groupDetails.groupType, '') END,
          'email': CASE WHEN principal.type = 'Group' THEN coalesce(principal.groupDetails.email, '') END,
          'user_principal_name': CASE WHEN principal.type = 'User' THEN coalesce(principal.userDetails.userPrincipalName, '') END,
          'app_id': CASE WHEN principal.type = 'ServicePrincipal' THEN coalesce(principal.servicePrincipalDetails.aadAppId, '') END
         } AS entry
  FROM role_assignments WHERE scope = 'Workspace'),
g AS (SELECT scopeId, list(entry ORDER BY ord) AS roles FROM r GROUP BY scopeId)
SELECT w.id AS workspace_id, w.displayName AS workspace_name, w.description AS workspace_description,
       w.capacityId AS capacity_id, coalesce(w.capacityRegion, '') AS capacity_region, coalesce(g.roles, []) AS roles
FROM workspaces w LEFT JOIN g ON g.scopeId = w.id
