-- The totals after every distinct page view.
-- uses: running_activity
SELECT seq, uid, ts, pv, os, ch, md, ba, search_item FROM running_activity
