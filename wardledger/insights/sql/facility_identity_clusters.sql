WITH RECURSIVE facts AS (
    SELECT facility, ['address', upper(trim(location.address, :spaces)),
                      trim(location.zip, :spaces)] AS fact
    FROM valid_records
    UNION
    SELECT facility, ['accreditation', body, code] FROM valid_terms
),
links AS (
    SELECT DISTINCT one.facility, other.facility AS neighbour
    FROM facts AS one JOIN facts AS other USING (fact)
    WHERE fact[2] <> '' AND fact[3] <> ''
),
reach (origin, facility) AS (
    SELECT facility, facility FROM facts
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (facility)
)
SELECT origin AS facility_id, min(facility) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY origin
