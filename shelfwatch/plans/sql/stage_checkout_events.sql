SELECT * FROM stg_checkout_events
