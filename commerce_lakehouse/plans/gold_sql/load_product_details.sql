-- Every product with its latest details. A weight is a plain decimal that fits the column.
WITH details AS (
    SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_description), '') AS product_description,
           CASE WHEN regexp_full_match(trim(product_weight), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(trim(product_weight) AS decimal(10,2)) END AS product_weight,
           nullif(trim(product_color), '') AS product_color, nullif(trim(product_size), '') AS product_size, load_time
    FROM product_detail_feed
), latest AS (
    SELECT * FROM details WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_time DESC, product_description DESC NULLS LAST,
        product_weight DESC NULLS LAST, product_color DESC NULLS LAST, product_size DESC NULLS LAST) = 1
)
SELECT p.product_id, d.product_description, d.product_weight, d.product_color, d.product_size
FROM dim_product p LEFT JOIN latest d ON p.product_id = d.product_id
