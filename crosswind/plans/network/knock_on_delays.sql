-- uses: linked_legs
SELECT row_ord, tail_std, previous_row_ord, previous_flag, bad_wx_flag,
    CASE WHEN previous_delay IS NOT NULL AND dep_delay IS NOT NULL
        THEN greatest(least(previous_delay, dep_delay), 0) END AS inherited_minutes
FROM linked_legs
WHERE linked
