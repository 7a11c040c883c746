SELECT * FROM stg_checkouts
