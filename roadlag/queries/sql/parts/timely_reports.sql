SELECT * FROM (${stream_new_reports}) WHERE abs(epoch(poll_ts) - epoch(datetime)) <= 3600
