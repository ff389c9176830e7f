-- Latest member versions with profile changes merged: the last change decides presence and the
-- four profile fields; any delete in a member's history clears the other columns.
WITH base AS (SELECT * FROM forum_users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC, Reputation DESC) = 1),
     ch AS (SELECT DISTINCT * FROM profile_changes),
     last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY UserId ORDER BY ChangedAt DESC, ChangeId DESC) = 1),
     dels AS (SELECT DISTINCT UserId FROM ch WHERE Action = 'delete')
SELECT coalesce(b.Id, l.UserId) AS Id,
       CASE WHEN l.UserId IS NULL THEN b.Reputation ELSE l.Reputation END AS Reputation,
       CASE WHEN l.UserId IS NULL THEN b.DisplayName ELSE l.DisplayName END AS DisplayName,
       CASE WHEN l.UserId IS NULL THEN b.Location ELSE l.Location END AS Location,
       CASE WHEN l.UserId IS NULL THEN b.LastAccessDate ELSE l.LastAccessDate END AS LastAccessDate,
       CASE WHEN d.UserId IS NOT NULL THEN NULL ELSE b.CreationDate END AS CreationDate,
       CASE WHEN d.UserId IS NOT NULL THEN NULL ELSE b.AccountId END AS AccountId
FROM base b FULL JOIN last l ON b.Id = l.UserId
LEFT JOIN dels d ON d.UserId = coalesce(b.Id, l.UserId)
WHERE l.UserId IS NULL OR l.Action <> 'delete'
