-- Whether nginx was ever observed running or stopped on each node.
SELECT name, EXISTS (
    SELECT 1 FROM service_checks c
    WHERE c.host = n.name AND c.service = 'nginx' AND c.observed IN ('running', 'stopped')) AS present
FROM nodes n
