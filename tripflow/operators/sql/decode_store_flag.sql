SELECT source_month, store_and_fwd_flag, store_and_fwd_flag_bool FROM enriched
