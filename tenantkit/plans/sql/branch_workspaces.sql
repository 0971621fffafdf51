-- Target workspace name of every repository project on every branch.
WITH p AS (SELECT DISTINCT branch, split_part(item_path, '/', 1) AS project FROM repo_files),
s AS (SELECT * FROM (VALUES ('main', '-PRD'), ('master', '-PRD'), ('dev', '-DEV'), ('develop', '-DEV'),
                            ('staging', '-STG')) t(branch, suffix))
SELECT p.branch, p.project, s.suffix IS NOT NULL AS known, s.suffix, p.project || s.suffix AS workspace_name
FROM p LEFT JOIN s ON s.branch = p.branch
