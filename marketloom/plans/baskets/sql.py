"""DuckDB reference queries for the basket jobs."""

BASKET_ITEMS = """
WITH held AS (
    SELECT DISTINCT (member_number, basket_date) AS basket, item_description AS item
    FROM basket_lines WHERE COLUMNS(*) IS NOT NULL
),
everyone AS (SELECT count(DISTINCT basket) FROM held)"""

_RULES_CTE = f"""{BASKET_ITEMS},
pairs AS (SELECT basket, a.item AS one, b.item AS two FROM held a JOIN held b USING (basket) WHERE a.item < b.item),
frequent AS (
    SELECT itemset, count(*) AS baskets
    FROM (SELECT [item] AS itemset FROM held
          UNION ALL SELECT [one, two] FROM pairs
          UNION ALL SELECT [one, two, item] FROM pairs JOIN held USING (basket) WHERE two < item)
    GROUP BY itemset HAVING 1000 * baskets >= (FROM everyone)
),
singled_out AS (
    SELECT [item] AS single, [other FOR other IN itemset IF other <> item] AS rest, baskets
    FROM (SELECT *, unnest(itemset) AS item FROM frequent WHERE len(itemset) > 1)
),
divisions(antecedent, consequent, baskets_both) AS (
    FROM singled_out UNION SELECT rest, single, baskets FROM singled_out
),
rules AS (
    SELECT divisions.*, a.baskets AS baskets_antecedent, c.baskets AS baskets_consequent,
           baskets_both / (FROM everyone) AS support, baskets_both / a.baskets AS confidence,
           baskets_both * (FROM everyone) / (a.baskets * c.baskets) AS lift
    FROM divisions JOIN frequent a ON a.itemset = antecedent JOIN frequent c ON c.itemset = consequent
    WHERE 10 * baskets_both >= a.baskets
)"""

FREQUENT_SETS = f"""{_RULES_CTE}
SELECT itemset, len(itemset)::INT AS size, baskets, baskets / (FROM everyone) AS support,
       (rank() OVER (PARTITION BY size ORDER BY baskets DESC))::INT AS rank
FROM frequent"""

ASSOCIATION_RULES = f"{_RULES_CTE} SELECT * FROM rules"

SUGGESTIONS = f"""{_RULES_CTE}
SELECT antecedent[1] AS item, (row_number() OVER best)::INT AS rank, consequent[1] AS suggestion, support, confidence,
       lift
FROM rules WHERE len(antecedent) = 1 AND len(consequent) = 1 AND lift > 1
WINDOW best AS (PARTITION BY antecedent ORDER BY round(lift, 9) DESC, confidence DESC, consequent)
QUALIFY rank <= 5"""

RULE_NETWORK = f"""{_RULES_CTE},
strongest AS (
    SELECT *, (row_number() OVER (ORDER BY round(lift, 9) DESC, confidence DESC, antecedent, consequent))::INT
           AS rule_rank
    FROM rules QUALIFY rule_rank <= 10
),
links AS (
    SELECT rule_rank, from_item, unnest(consequent) AS to_item, lift, confidence
    FROM (SELECT *, unnest(antecedent) AS from_item FROM strongest)
),
hubs AS (
    SELECT from_item AS hub, count(*)::INT AS partners
    FROM (SELECT from_item, to_item FROM links UNION SELECT to_item, from_item FROM links)
    GROUP BY hub ORDER BY partners DESC, hub LIMIT 1
)
SELECT *, (SELECT hub FROM hubs) AS hub, (SELECT partners FROM hubs) AS hub_partners FROM links"""
