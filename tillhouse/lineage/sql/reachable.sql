-- uses: observed_edges
-- Breadth first. A relation on a cycle reaches itself.
WITH RECURSIVE found(origin, reached, hops) USING KEY (origin, reached) AS (
    SELECT src, dst, 1 FROM observed_edges
    UNION ALL
    SELECT DISTINCT origin, dst, hops + 1
    FROM found JOIN observed_edges ON reached = src
    WHERE NOT EXISTS (FROM recurring.found AS seen WHERE seen.origin = found.origin AND seen.reached = dst)
)
FROM found
