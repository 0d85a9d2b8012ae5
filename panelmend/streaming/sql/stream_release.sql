-- uses: prepare_release
SELECT * EXCLUDE (family) FROM prepare_release
