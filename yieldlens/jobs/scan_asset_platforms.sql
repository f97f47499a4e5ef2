-- The platform listing in response order.
SELECT seq, id, name FROM asset_platforms ORDER BY seq
