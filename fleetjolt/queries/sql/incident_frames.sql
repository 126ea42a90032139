-- uses: anchors, merge_frames
SELECT *, ts - t0 AS dt
FROM merge_frames JOIN anchors USING (vin, crash_date)
