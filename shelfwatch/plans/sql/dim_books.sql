SELECT * FROM dim_bk
