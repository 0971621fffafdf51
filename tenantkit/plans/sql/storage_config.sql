-- Non-staging lakehouses and warehouses with endpoint or connection details.
SELECT id, workspaceId, type, displayName, description, coalesce(folderId, '') AS folder_id,
       CASE WHEN type = 'Lakehouse' THEN properties.sqlEndpointProperties.id END AS sql_endpoint_id,
       CASE WHEN type = 'Lakehouse' THEN properties.sqlEndpointProperties.connectionString END
           AS sql_endpoint_connection_string,
       CASE WHEN type = 'Warehouse' THEN properties.connectionString END AS connection_string
FROM (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
WHERE type IN ('Lakehouse', 'Warehouse')
  AND (displayName IS NULL OR NOT contains(lower(displayName), 'staging'))
