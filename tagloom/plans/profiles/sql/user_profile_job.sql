-- The profiles whose line and label lie within five days of the snapshot.
-- uses: merged_profiles
SELECT * EXCLUDE (launches) FROM merged_profiles WHERE NOT launches
