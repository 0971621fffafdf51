-- Folder part, name and type of every repository item path.
WITH p AS (SELECT DISTINCT item_path, string_split(item_path, '/') AS segs FROM repo_files),
q AS (SELECT item_path, segs, segs[len(segs)] AS last FROM p)
SELECT item_path,
       CASE WHEN len(segs) > 1 THEN array_to_string(segs[1:len(segs) - 1], '/') END AS folder,
       CASE WHEN contains(last, '.') THEN last[1:length(last) - length(split_part(last, '.', -1)) - 1] ELSE last END AS name,
       CASE WHEN contains(last, '.') THEN split_part(last, '.', -1) END AS type
FROM q
