-- Runs, busy seconds and most runs at once per runner and hour.
WITH e AS (SELECT run_id, runner, epoch_us(ts) AS us FROM run_events
           WHERE ts IS NOT NULL AND lower(trim(status, E' \t\n\x0b\x0c\r')) IN ('start', 'success', 'failure', 'aborted')),
s AS (SELECT run_id, runner, min(us) AS a, max(us) AS b FROM e GROUP BY ALL HAVING min(us) < max(us)),
h AS (SELECT run_id, runner, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS hour, a, b FROM s),
c AS (SELECT run_id, runner, hour, greatest(a, hour * 3600000000) AS a, least(b, (hour + 1) * 3600000000) AS b FROM h),
-- the number of open runs can only rise at a start
p AS (SELECT x.runner, x.hour, x.a, x.run_id, count(*) AS n FROM c x JOIN c y ON x.runner = y.runner AND x.hour = y.hour AND y.a <= x.a AND x.a < y.b
      GROUP BY ALL),
-- a part of a run counts as busy beyond what earlier parts have covered
u AS (SELECT *, max(b) OVER (PARTITION BY runner, hour ORDER BY a, b, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM c),
busy AS (SELECT runner, hour, count(*) AS runs, sum(greatest(b - greatest(a, coalesce(covered, a)), 0)) AS us FROM u GROUP BY ALL)
SELECT runner, make_timestamptz(hour * 3600000000) AS hour_start, runs, us / 1e6 AS busy_s, peak_runs
FROM busy JOIN (SELECT runner, hour, max(n) AS peak_runs FROM p GROUP BY ALL) USING (runner, hour)
