-- Nodes whose whole name matches web.* and not web0+1.*.
SELECT name, hostname FROM nodes
WHERE regexp_full_match(name, 'web.*') AND NOT regexp_full_match(name, 'web0+1.*')
