SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC, day DESC, region NULLS LAST)::INT AS row_no,
  *, count(*) OVER () AS total_rows
FROM $daily_region_summary QUALIFY row_no <= 20
