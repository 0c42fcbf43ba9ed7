"""Baskets of watchlists over joins that stay small for tickers on very many lists."""

from barkeep.plans.watchlists import watchlist_returns


def test_lists_with_the_same_members_share_values_and_tickers_are_joined_by_year(spark):
    prices = spark.sql("""SELECT ticker, date, close FROM VALUES
        ('A', date'2023-12-29', 10D), ('A', date'2024-01-02', 11D), ('B', date'2023-12-28', 10D),
        ('B', date'2023-12-29', 20D), ('B', date'2024-01-02', 26D) AS t(ticker, date, close)""")
    lists = spark.sql("SELECT id AS watchlist_id, if(id < 3, 'a,B', 'b') AS symbols FROM range(1, 4)")
    found = watchlist_returns(prices, lists)
    rows = {(r.watchlist_id, str(r.date)): (r.members, round(r.basket_return, 9), round(r.total_return, 9))
            for r in found.collect()}
    both = {"2023-12-29": (1, 1.0, 1.0), "2024-01-02": (2, 0.2, 1.2)}
    assert rows == {(n, d): v for n in (1, 2) for d, v in both.items()} | {
        (3, "2023-12-29"): (1, 1.0, 1.0), (3, "2024-01-02"): (1, 0.3, 1.3)}
    assert "year" in found._jdf.queryExecution().optimizedPlan().toString()
