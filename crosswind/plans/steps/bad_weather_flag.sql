-- uses: flagged_flights
SELECT row_ord, origin_score, dest_score, bad_wx_flag FROM flagged_flights
