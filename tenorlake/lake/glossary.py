"""Column descriptions, keyed by column name and shared across all tables."""

COLUMN_DESCRIPTIONS = {
    "_loaded_at": "When the row entered the lake",
    "active": "Whether loads pick the series up",
    "api_endpoint": "Address at which the provider serves data",
    "ask": "Quote at which dealers sell",
    "ask_yield": "Yield implied by the ask price",
    "asset_class": "Kind of market the series belongs to",
    "auction_date": "Day of the sale",
    "benchmark_id": "Series that this one is measured against",
    "bid": "Quote at which dealers buy",
    "bid_yield": "Yield implied by the bid price",
    "callable": "Whether the issuer may repay early",
    "category": "Broad group of the indicator or trader",
    "central_bank": "The country's monetary authority",
    "central_bank_abbrev": "Short name of the monetary authority",
    "change_long": "Long contracts gained since the report before",
    "change_net": "Change in the net position since the report before",
    "change_short": "Short contracts gained since the report before",
    "competitive_accepted_amt": "Face value sold to bidders who named a rate",
    "contact_info": "Whom to ask at the provider",
    "contract": "Code of the future in which positions are held",
    "contract_code": "Code of the future",
    "contract_month": "Delivery month letter and two-digit year",
    "contract_type": "Part of the curve that the future covers",
    "conversion_factors": "Futures the security can be delivered into, each with its factor",
    "counterpart": "Kind of swap or benchmark series that a spread is taken against",
    "country_code": "Two-letter code of the country",
    "country_name": "Name of the country",
    "coupon_rate": "Yearly coupon as a decimal",
    "currency": "Currency of the cash flows",
    "curve_name": "Curve that was fitted",
    "curve_type": "Name or kind of the curve",
    "cusip": "Identifier of the security",
    "date": "Day that the row describes",
    "day": "Day of the month",
    "day_count": "Rule that turns days into years on the fixed leg",
    "day_name": "English name of the weekday",
    "day_of_week": "Weekday, from Monday 1 to Sunday 7",
    "decision_type": "What the meeting decided",
    "default_currency": "Currency in which the country's markets quote",
    "delta": "Sensitivity of the option to its underlying rate",
    "desk_note": "The vendor's free remark",
    "dot_plot_median": "Middle rate projection of the members, as a decimal",
    "entity": "Market, series or future that a spread belongs to",
    "expiry": "Time until the option expires",
    "feed": "Load that the series belongs to",
    "fetched_at": "When the provider returned the row",
    "file_name": "File that the line comes from",
    "fixed_frequency": "How often the fixed leg pays",
    "float_frequency": "How often the floating leg resets",
    "frequency": "How often the series is observed",
    "goodness_of_fit": "Root mean squared error of the fit",
    "govt_curve": "Government curve of the row's market",
    "high": "Highest price of the session",
    "high_investment_rate": "Highest yield accepted at the sale",
    "holiday_name": "Name of the holiday, if any",
    "indicator": "Readable name of the series",
    "instrument": "Curve point or security that was measured",
    "instrument_kind": "Whether a yield or a price is measured",
    "instrument_type": "Cap or floor",
    "int_rate": "Yearly coupon as a decimal",
    "is_active": "Whether the entry is in use",
    "is_business_day": "Whether markets are open",
    "is_holiday": "Whether the day is a holiday; null if holidays were not supplied",
    "is_month_end": "Whether the day closes its month",
    "is_quarter_end": "Whether the day closes its quarter",
    "is_year_end": "Whether the day closes its year",
    "issue_date": "Day on which the security is delivered to buyers",
    "line_id": "Position of the line; a file's lowest is its header",
    "line_no": "Position in the catalogue; later lines override earlier ones",
    "line_text": "The line as it stands in the file",
    "long_positions": "Contracts held long",
    "low": "Lowest price of the session",
    "market_timezone": "Time zone of the country's markets",
    "maturity": "Term of the instrument, as a label",
    "maturity_date": "Day on which the principal is repaid",
    "meeting_date": "Day of the decision",
    "model_type": "Model that was fitted",
    "month": "Calendar month",
    "net_positions": "Long contracts less short contracts",
    "net_z_score": "How unusual the net position is among a year of reports",
    "next_business_day": "Nearest business day after this one",
    "noncompetitive_accepted_amt": "Face value sold to bidders who took the clearing rate",
    "observation_date": "Period that the figure measures",
    "open": "First price of the session",
    "open_interest": "Contracts outstanding at the close",
    "original_term": "Term at the first sale",
    "parameter_name": "Which parameter of the model",
    "parameter_value": "Its fitted value",
    "percentile_1y": "Share of the last 252 values at or below this one",
    "price": "Last price of the session",
    "price_clean": "Price per 100 face without accrued interest",
    "price_dirty": "Price per 100 face with accrued interest",
    "prior_business_day": "Nearest business day before this one",
    "prior_settlement": "Settlement price of the session before",
    "quarter": "Calendar quarter",
    "quote_type": "Side of the quote: MID, BID or ASK",
    "rate": "Fixed rate as a decimal",
    "rate_change": "Move of the target in basis points",
    "realized_vol": "Annualised volatility of log returns",
    "realized_vol_bp": "Annualised volatility of rate changes, in basis points",
    "realtime_end": "Last day on which the value stood; 9999-12-31 while it still does",
    "realtime_start": "Day on which the value was published",
    "reliability_tier": "Rank of the provider; 1 is trusted most",
    "reopening_of": "Security that this issue adds to",
    "report_date": "Day on which positions were counted",
    "security_term": "Term at the sale, as a label",
    "security_type": "Kind of security",
    "series_id": "The provider's identifier of the series",
    "settlement": "Official closing price",
    "settlement_lag": "Business days from trade to start",
    "short_positions": "Contracts held short",
    "source": "Provider of the row",
    "source_code": "Short name of the provider",
    "source_name": "Full name of the provider",
    "source_type": "Kind of provider",
    "spread_type": "Shape of the spread",
    "spread_value": "Spread in basis points",
    "statement_hawkish_score": "Tone of the statement, as supplied",
    "strike": "Strike, as a rate or an offset from the money",
    "subcategory": "Narrower group inside the category",
    "target_rate": "Policy rate after the meeting, as a decimal",
    "tenor": "Term of the rate, such as 3M or 10Y",
    "tenor_1": "Shortest leg",
    "tenor_2": "Second leg",
    "tenor_3": "Longest leg of a butterfly",
    "term_days": "Length of a loan in calendar days",
    "total_accepted_amt": "Face value sold",
    "unit": "Unit of the value",
    "ust_label": "Display name of the security",
    "value": "The observation, in the provider's unit",
    "vol_type": "NORMAL or LOGNORMAL",
    "volatility": "Implied volatility: basis points if normal, else a decimal",
    "volume": "Quantity traded",
    "window": "Number of daily changes in the estimate",
    "window_days": "Number of daily changes measured",
    "year": "Calendar year",
    "yield": "Yield as a decimal",
    "z_score_20d": "Standard deviations from the mean of the last 20 values",
    "z_score_60d": "Standard deviations from the mean of the last 60 values",
}
