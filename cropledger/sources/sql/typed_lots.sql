-- The packing sheet with NaN as null.
SELECT * REPLACE (
    if(isnan(bruto_kg), NULL, bruto_kg) AS bruto_kg,
    if(isnan(netto_kg), NULL, netto_kg) AS netto_kg,
    if(isnan(waste_tangkai), NULL, waste_tangkai) AS waste_tangkai,
    if(isnan(waste_buah_busuk), NULL, waste_buah_busuk) AS waste_buah_busuk)
FROM packing_house
