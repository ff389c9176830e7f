-- One row per member id: latest LastAccessDate, then highest Reputation.
SELECT Id, Reputation, CreationDate, DisplayName, LastAccessDate, WebsiteUrl, Location, AboutMe, Views, UpVotes, DownVotes, AccountId
FROM forum_users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC, Reputation DESC) = 1
