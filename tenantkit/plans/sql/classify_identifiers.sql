-- Every workspace and item id or name, marked as id or name.
WITH v AS (
  SELECT id AS value FROM workspaces UNION SELECT displayName FROM workspaces
  UNION SELECT id FROM artifacts UNION SELECT displayName FROM artifacts)
SELECT value,
       regexp_full_match(
         replace(regexp_replace(replace(replace(value, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''),
         '[0-9a-fA-F]{32}') AS is_id
FROM v WHERE value IS NOT NULL
