-- Unfiltered row count of the boardings source.
SELECT 'source_boarding_records' AS check_name, count(*) AS records FROM boarding_records
