-- Every stored reading, with what derives from it.
WITH typed AS (FROM readings) FROM $derived
