-- Flat role columns by principal type.
SELECT ord, scope, scopeId, id AS user_uuid, principal.type AS user_type, role,
       coalesce(principal.displayName, '') AS display_name,
       CASE WHEN principal.type = 'Group' THEN coalesce(principal.groupDetails.groupType, '') END AS group_type,
       CASE WHEN principal.type = 'Group' THEN coalesce(principal.groupDetails.email, '') END AS email,
       CASE WHEN principal.type = 'User' THEN coalesce(principal.userDetails.userPrincipalName, '') END
           AS user_principal_name,
       CASE WHEN principal.type = 'ServicePrincipal' THEN coalesce(principal.servicePrincipalDetails.aadAppId, '') END
           AS app_id
FROM (SELECT * FROM role_assignments QUALIFY row_number() OVER (PARTITION BY ord) = 1)
