-- uses: reachable
SELECT origin AS relation_name, min(reached) AS group_id, count(*) AS group_size
FROM (SELECT origin, reached FROM reachable INTERSECT SELECT reached, origin FROM reachable)
GROUP BY origin
