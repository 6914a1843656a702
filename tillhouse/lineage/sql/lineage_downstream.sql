-- uses: reachable
SELECT origin AS start_relation, reached AS downstream_relation, hops
FROM reachable
WHERE origin <> reached AND contains(origin, '.') AND ends_with(split_part(origin, '.', 1), '_raw')
