-- The profiles whose line and label lie within a day of a snapshot that counts launches.
-- uses: merged_profiles
SELECT * EXCLUDE (launches) FROM merged_profiles WHERE launches
