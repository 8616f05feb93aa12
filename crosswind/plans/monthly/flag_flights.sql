-- uses: flagged_flights
SELECT row_ord, flight_date, hour, origin_score, dest_score, bad_wx_flag, delayed FROM flagged_flights
