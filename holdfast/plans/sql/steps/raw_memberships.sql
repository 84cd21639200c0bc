SELECT 0 AS folder_id, *, received_at AS arrival FROM memberships
