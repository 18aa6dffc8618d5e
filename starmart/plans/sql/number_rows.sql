-- Positions 1..N in (date, country, province, lat_, long_, reported_at, uuid), nulls first.
SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST, country ASC NULLS FIRST, province ASC NULLS FIRST,
                                   lat_ ASC NULLS FIRST, long_ ASC NULLS FIRST, reported_at ASC NULLS FIRST,
                                   uuid ASC NULLS FIRST) AS row_id, uuid
FROM case_series
