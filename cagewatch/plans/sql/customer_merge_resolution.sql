WITH RECURSIVE pointers AS (
    SELECT customernumber, min(merged_into) FILTER (merged_into <> customernumber) AS target
    FROM mdm_customer GROUP BY customernumber),
walks(customernumber, trail, upcoming) AS (
    SELECT customernumber, [customernumber], target FROM pointers
    UNION ALL
    SELECT w.customernumber, list_append(trail, upcoming), p.target
    FROM walks w LEFT JOIN pointers p ON p.customernumber = upcoming
    WHERE NOT list_contains(trail, upcoming))
SELECT customernumber,
       if(upcoming IS NULL, trail[-1], list_min(trail[list_position(trail, upcoming):])) AS survivor,
       (list_position(trail, survivor) - 1)::INT AS hops, upcoming IS NOT NULL AS has_loop
FROM walks WHERE upcoming IS NULL OR list_contains(trail, upcoming)
