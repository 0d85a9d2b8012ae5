-- uses: incremental_release
-- Form encoding differs from url_encode in the space, the asterisk and the tilde.
SELECT doncode, kpi_code,
       concat('kpicode=', url_encode(kpi_code), '&year=2023&don_code=', url_encode(doncode),
              '&value=', value, '&source=', source, '&user=data%2Brelease%40example.invalid')
           .replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS request
FROM incremental_release
