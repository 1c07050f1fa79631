WITH corrected AS (${upsert_flight_corrections})
FROM (
    WITH flights AS (FROM corrected), airports AS (${ingest_airports})
    FROM (${build_fact})
)
