-- The registered entities.
SELECT kpi_don_code AS doncode, nso_don_name, nso_zon_name AS zone, iso_3 FROM entity_registry
