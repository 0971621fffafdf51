-- Connection and sync state of every workspace.
SELECT id AS workspace_id, git IS NOT NULL AS connected,
       coalesce(nullif(git.remoteCommitHash, '') = nullif(git.workspaceHead, ''), false) AS in_sync
FROM workspaces
