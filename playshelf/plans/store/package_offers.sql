-- uses: current_documents
WITH packs AS (
    SELECT
        appid,
        currency,
        unnest(data.package_groups) AS pack,
        generate_subscripts(data.package_groups, 1) AS pack_place
    FROM current_documents
), offers AS (
    SELECT
        appid,
        pack_place::INT AS group_position,
        offer_place::INT AS offer_position,
        pack.name AS group_name,
        try_cast(regexp_extract(offer.packageid, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS package_id,
        coalesce(currency, '-') AS currency,
        try_cast(regexp_extract(offer.price_in_cents_with_discount, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) / 100 AS price
    FROM (SELECT *, unnest(pack.subs) AS offer, generate_subscripts(pack.subs, 1) AS offer_place FROM packs)
)
SELECT *, if(package_id IS NULL, NULL, count(DISTINCT appid) OVER (PARTITION BY package_id)) AS games_in_package
FROM offers
