-- Each utility's last registry row, with its platform also in normalized form.
SELECT *, lower(regexp_replace(platform, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS platform_key
FROM registry
WHERE entry_id IN (SELECT max(entry_id) FROM registry WHERE utility_id IS NOT NULL GROUP BY utility_id)
