-- Nodes with osFamily exactly 'unix' and env exactly 'prod'.
SELECT name, attrs['osName'] AS osName, attrs['role'] AS role FROM nodes
WHERE attrs['osFamily'] = 'unix' AND attrs['env'] = 'prod'
