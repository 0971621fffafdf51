-- Non-staging lakehouses and warehouses.
SELECT id, workspaceId, type, displayName
FROM (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
WHERE type IN ('Lakehouse', 'Warehouse')
  AND (displayName IS NULL OR NOT contains(lower(displayName), 'staging'))
